"""Preparation of text corpora for language-model training.

Every module holds one operator over DataFrames of documents or vectors;
``jobs`` applies them to the tables of a folder.

Operators read a key column (``doc_id`` unless told otherwise) and a text
column and ignore all others, so extra columns never clash with theirs.  The
key names a document: rows that repeat a key are returned as often as they
occur.
"""
