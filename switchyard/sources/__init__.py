"""I/O for datasets, intermediate tables, partition layouts and databases."""
