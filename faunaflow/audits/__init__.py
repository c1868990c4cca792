"""Read-only checks of the source, the landed files, staging and the warehouse."""
