"""Operators that turn a table of documents into training data for language models.

Every operator reads only the `doc_id` (integer) and `text` columns, so extra input columns
cannot collide with its internal ones. Nothing else in Sunledger depends on this package.
"""
