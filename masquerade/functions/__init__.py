"""Column expressions: keyed digests, fake values, date and address parsing."""
