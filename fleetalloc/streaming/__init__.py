"""Structured Streaming jobs: placement, intake, appends and headroom as rows arrive."""
