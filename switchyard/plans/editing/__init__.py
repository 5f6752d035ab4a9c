"""Jobs that apply submitted form edits to the tables."""
