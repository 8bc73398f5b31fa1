"""Anonymization of rows as they arrive, with Structured Streaming."""
