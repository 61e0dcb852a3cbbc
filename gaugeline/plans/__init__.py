"""End-to-end jobs: catalog refresh, incremental syncs, and the query entry points."""
