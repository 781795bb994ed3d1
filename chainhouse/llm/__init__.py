"""Text corpus preparation for language model training: filtering, deduplication, tokenization and archiving.

Operators take documents with an integer `doc_id` and a `text`, or pages with `page_id`, `url` and `html`. Unless an
operator documents otherwise, edge cases are handled as follows:

- Every input row produces one output row, even if it is a duplicate or has a null id. Empty input produces no rows.
- Null text is treated as empty. Texts are never truncated, regardless of length.
- Other columns are never read, whatever their names. Functions that filter or rewrite documents pass them through.
"""
