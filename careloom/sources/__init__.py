"""Readers and writers for tables, file directories, CSV, the catalog and job output directories."""
