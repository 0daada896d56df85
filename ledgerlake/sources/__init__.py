"""Schemas, raw readers, incremental merges and versioned storage."""
