"""Operators that prepare a corpus of documents for training language models.

Every operator takes a DataFrame with ``doc_id`` and ``text``. Other columns are ignored regardless of name, null
text is treated as empty, and empty input returns an empty result. ``queries`` runs each one on a data directory.
"""
