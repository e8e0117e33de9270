"""Structured Streaming jobs over arriving customer records and landed files."""
