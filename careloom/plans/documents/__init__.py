"""Document processing jobs for invoices, scans and web pages."""
