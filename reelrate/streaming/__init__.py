"""Structured Streaming jobs that incrementally update tables as rating events and files arrive."""
