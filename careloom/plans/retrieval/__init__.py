"""Indexing, search and question answering jobs."""
