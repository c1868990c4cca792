"""Source-to-staging ingestion: normalize documents, land snapshots and stage files."""
