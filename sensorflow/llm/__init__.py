"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames and the query that applies it to
a folder of tables.  Nothing else in the library imports this package.
"""
