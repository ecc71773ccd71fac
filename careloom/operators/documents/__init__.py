"""Parse files and web pages into typed elements, and extract fields and line items from invoices."""
