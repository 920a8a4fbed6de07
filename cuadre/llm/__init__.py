"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

* Null text is treated as empty, and texts are never truncated.
* Rows with a null ``doc_id`` are dropped because results can't reference them.
* Other columns are ignored regardless of name. Empty input produces an empty result.
* Each operator documents how it handles duplicate rows. Distinct texts should have distinct ids;
  otherwise, a result for an id applies to all texts that share it.

Nothing else in the library imports this package.
"""
