"""Jobs that read, search and sort tables."""
