"""Sinks for Parquet tables and plain files that become visible only once fully written."""
