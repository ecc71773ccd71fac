"""Raw file ingestion: CSV loads, staged file collections and merges of updated documents."""
