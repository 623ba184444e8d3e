"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents and returns a DataFrame; a null
text counts as an empty one. ``queries`` applies each of them to a folder of
tables.
"""
