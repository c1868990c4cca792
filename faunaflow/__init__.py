"""Spark jobs that load a paginated JSON creature catalogue into a warehouse and report on it."""

__version__ = "0.1.0"
