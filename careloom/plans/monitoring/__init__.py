"""Monitoring jobs for the assistant's request log."""
