"""Streaming jobs that incrementally update tables and documents."""
