"""Jobs that classify, clean and summarize free text."""
