"""Structured Streaming jobs that incrementally update results as reviews arrive."""
