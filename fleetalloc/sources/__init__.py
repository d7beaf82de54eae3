"""Readers for the input tables and the JSON request envelopes."""

from fleetalloc.sources.tables import read_input, read_inputs

__all__ = ["read_input", "read_inputs"]
