"""Text corpus preparation for LLM training: filtering, deduplication, scoring, search and tokenization.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Unless documented otherwise, each operator:

- Returns one row per input row. Duplicate rows and null IDs pass through, and empty input gives empty output.
- Processes full texts without truncation, so a task needs memory of a few tens of times the longest text's size.
- Treats null text as empty and decodes invalid UTF-8 bytes as U+FFFD.
- Ignores all other columns, regardless of name. With `keep_rows`, it returns each input row unchanged in a
  `document` struct column, so that filtering does not require a join.
"""
