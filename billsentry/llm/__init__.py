"""Corpus preparation for language model training: filter, deduplicate, score, mix and pack.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns; some also
read ``source``. They read no other columns, so extra columns may have any name. Nothing else in
the library depends on this package.
"""
