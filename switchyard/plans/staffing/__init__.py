"""Head counts and the staff change feed."""
