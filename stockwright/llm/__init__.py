"""Preparation of text corpora for training language models.

Every module holds one operator that takes a DataFrame and column names and
returns a DataFrame; ``jobs`` applies them to a folder of tables.  Nothing
outside this package imports it.
"""
