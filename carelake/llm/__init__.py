"""Prepare text for training language models: extract, filter, deduplicate, score and tokenize.

The operators take *documents* (``doc_id``, ``text``) or *pages* (``page_id``, ``url``, ``html``).
Unless an operator's docstring says otherwise, edge cases are handled as follows:

- Null text is treated as an empty string, and input text is never truncated.
- Each input row produces one output row, so duplicate rows produce duplicate results and empty
  input produces empty output.
- A row is identified by its id and its content. Rows are ordered by id, nulls last, with a content
  hash as the tiebreaker.
- Extra columns are ignored. When an operator adds columns to its input, it overwrites any existing
  columns with the same names.

Nothing else in carelake depends on this package.
"""
