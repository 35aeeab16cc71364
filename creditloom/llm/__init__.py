"""Prepare a text corpus for language-model training: filter, deduplicate, mix and pack it.

Operators take DataFrames with ``doc_id`` and ``text``. Nothing else in the library depends on
this package.
"""
