"""Structured Streaming jobs. Each consumes a streaming DataFrame and incrementally updates a stored table."""
