"""Preparation of text for training language models: extraction, filters, de-duplication, mixing.

Every operator takes and returns DataFrames.  ``queries`` applies each of them
to the tables of one input folder.
"""
