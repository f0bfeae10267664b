"""Structured Streaming jobs that incrementally update a stored table as files arrive."""
