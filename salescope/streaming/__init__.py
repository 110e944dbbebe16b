"""Structured Streaming jobs over arriving files, with exactly-once sinks."""
