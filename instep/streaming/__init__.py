"""Structured Streaming jobs that incrementally update tables from input feeds."""
