"""Source, landing and staging jobs for a dataset directory."""
