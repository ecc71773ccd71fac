"""Jobs that evaluate the assistant's answers."""
