"""Jobs that load raw files into tables."""
