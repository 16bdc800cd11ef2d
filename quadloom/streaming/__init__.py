"""Structured Streaming jobs that incrementally update catalogs and reports."""
