"""Jobs that build test datasets, either synthetic or sampled from a real dataset."""
