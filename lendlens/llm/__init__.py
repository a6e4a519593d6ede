"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame of either documents (with at least `doc_id` and `text`) or embeddings. Nothing else in the
library depends on this package.
"""
