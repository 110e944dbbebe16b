"""Inputs and outputs: declared schemas, table readers, warehouse layers, CSV extracts and ingest."""
