"""Batch inference with hosted models: backends, response caching, the call log, and the jobs that use them."""
