"""Preparing text corpora for training language models.

Operators take DataFrames and return DataFrames. Unless one says otherwise,
a null text counts as an empty one, rows that repeat a document give the same
result for each copy, and columns other than the named ones are ignored.
"""
