"""Preparing text corpora for language-model training: filtering,
deduplication, secret scanning, tokenizing and packing.

Operators take a table of documents with the columns `doc_id` (integer) and
`text`; other columns are ignored unless an operator says otherwise.
"""
