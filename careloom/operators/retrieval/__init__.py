"""Keyword search, vector search and retrieval-based question answering over articles and tickets."""
