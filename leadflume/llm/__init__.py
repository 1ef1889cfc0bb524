"""Text and chat preprocessing for LLM training: filtering, fingerprinting, pseudonymization, tokenization and packing.

The operators take a DataFrame of documents with an integer `doc_id` and a `text` column, or of chat turns as described
in `conversations`. Unless a document operator states otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are processed in full. A task's memory is bounded by a fixed chunk size or by its longest text.
- Each row is treated as a separate document, even with duplicate rows, duplicate ids or null ids.
- Other columns pass through unchanged. An input column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual output schema.
"""
