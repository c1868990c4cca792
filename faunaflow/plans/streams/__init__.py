"""Streaming jobs that run on a replay of a dataset directory."""
