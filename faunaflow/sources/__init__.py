"""Readers for the catalogue source, landing folders, JSON records and Parquet datasets."""
