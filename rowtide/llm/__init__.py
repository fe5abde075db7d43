"""Operators that turn a corpus of documents into training data for language models.

They take DataFrames with ``doc_id`` and ``text`` columns and share these conventions:

- Null text is treated as an empty string, and text is never truncated.
- IDs may be null or duplicated. Each input row gets its own result row.
- Other columns are read only when requested, so their names cannot collide with output columns.
- Empty input produces an empty result.

Nothing else in the library depends on this package.
"""
