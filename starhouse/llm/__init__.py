"""Operators that prepare text and vectors for training language models.

Each module holds one operator working on DataFrames; ``jobs`` applies them to
the stored tables.  Nothing outside this package imports it.
"""
