"""Corpus preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. The rest of the
library does not depend on this package.
"""
