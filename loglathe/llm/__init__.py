"""Operators that prepare text corpora for training language models.

Documents are rows with an integer `doc_id` and a `text`. Both columns may contain duplicates and nulls. An
operator that adds columns overwrites existing columns of the same name and preserves all others.
"""
