"""Text corpus preprocessing for LLM training: filtering, scoring, deduplication and packing.

Nothing else in the library imports this package. Unless an operator documents otherwise:

- Documents are rows with an integer `doc_id` and a `text`. Other columns are ignored regardless
  of their names, and operators that return documents pass them through unchanged.
- A null text is treated as an empty string, and a null `doc_id` is preserved.
- Each input row produces its own result, so duplicate rows produce duplicate results.
- Texts are never truncated, and an empty input produces an empty result.
"""
