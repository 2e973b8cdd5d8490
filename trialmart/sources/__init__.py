"""Readers for the registry tables, the paged listing and landed NDJSON, and the sinks."""
