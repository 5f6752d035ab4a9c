"""Jobs that load, copy and partition whole datasets."""
