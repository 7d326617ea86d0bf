"""Structured Streaming jobs: scoring arriving profile requests, appending survey rows."""
