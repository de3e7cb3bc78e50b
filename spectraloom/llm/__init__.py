"""Operators that turn a text corpus into training data for language models.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``; some also use ``lang`` and ``source``.
Unless documented otherwise, edge cases are handled as follows:

- Null text is treated as an empty string, and text is never truncated.
- A null ``doc_id``, ``lang`` or ``source`` is treated as a regular value and sorts last.
- Each input row produces one output row, so duplicates are preserved and empty input produces empty output.
- Reports ignore extra columns, regardless of name. Filters pass them through unchanged.

``queries`` applies each operator to a directory of tables. Nothing outside this package depends on it.
"""
