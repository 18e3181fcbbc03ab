"""Operators that prepare a text corpus for training language models.

They take `docs`, a DataFrame with an integer `doc_id` and a string `text`, and handle edge cases consistently:

- Null text is treated as an empty string, and invalid UTF-8 bytes are read as U+FFFD.
- Rows with a null `doc_id` are dropped, because they cannot be identified in the output.
- Every other row produces its own result, including duplicates. Rows that share an id keep their own texts.
- Extra columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
- Texts are never truncated.
"""
