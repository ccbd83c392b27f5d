"""Structured Streaming jobs that consume feed pages as they land."""
