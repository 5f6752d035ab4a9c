"""Read-only jobs that report data quality issues."""
