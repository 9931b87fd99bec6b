"""Operators that prepare text corpora for training language models.

Nothing outside this subpackage imports it. Every operator takes DataFrames and column
names; ``queries`` applies each one to the stored tables.
"""
