"""Structured Streaming jobs that incrementally update products as imagery arrives."""
