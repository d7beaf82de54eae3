"""End-to-end jobs over the input tables, one function per job."""
