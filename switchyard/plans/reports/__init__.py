"""Reports, views and summaries per station."""
