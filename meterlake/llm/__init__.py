"""Operators that prepare text corpora for training language models.

Each operator takes DataFrames and returns a DataFrame. A corpus must have `doc_id` and `text` columns. Other columns
are ignored by operators that report on documents, and passed through by those that filter or rewrite them.
Nothing else in the library depends on this package.
"""
