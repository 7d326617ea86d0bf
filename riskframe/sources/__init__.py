"""Declared source schemas, the source registry, ingest and label pairing."""
