"""Service desk jobs."""
