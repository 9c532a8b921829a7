"""Corpus preparation for language-model training: scoring, filtering, deduplication and mixing.

Operators take a DataFrame of documents, with a bigint ``doc_id`` and a string ``text``, and return
a DataFrame. Words are delimited by ASCII whitespace. An empty input produces an empty result.
Operators that add columns overwrite input columns of the same name and pass all others through.
Operators that list their output columns ignore all other input columns.

Nothing else in the library depends on this package.
"""
