"""Warehouse load, merge and data mart jobs for a dataset directory."""
