"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, they all handle edge cases the same way:

- Null text is treated as empty, and text is never truncated.
- IDs may be null or duplicated. Where order matters, null IDs sort last.
- Each input row produces one output row, so empty input produces empty output.
- Extra columns are passed through. Any that share a name with an output column are overwritten.

Nothing outside this subpackage depends on it.
"""
