"""Assistant monitoring: the trace archive and metrics for load, errors and latency."""
