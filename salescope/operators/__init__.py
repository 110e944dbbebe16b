"""Reusable DataFrame operators: deduplication, distributed positions and tiles, hot-key
joins, and versioned snapshot tables for merges on plain Parquet."""
