"""Structured Streaming jobs that update tables incrementally as data arrives."""
