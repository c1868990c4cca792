"""Data quality audits of a dataset directory."""
