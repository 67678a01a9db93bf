"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame and the names of the columns it works on and
returns a DataFrame. ``queries`` applies each of them to the stored tables.
"""
