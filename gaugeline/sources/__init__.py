"""Scans and sinks: source tables, the catalog table, the points store and fetched payloads."""
