"""Operators that turn a table of documents into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, edge cases are handled as follows:

- Null text is treated as an empty string, and a null ``doc_id`` sorts last.
- Rows with the same ``doc_id`` but different text are distinct documents, ordered by text hash.
  Rows that match on both are duplicates of one document, and each row gets a result.
- Other columns are ignored, regardless of name. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
- Texts are processed whole, so task memory scales with the longest text, not the table size.
"""
