"""Structured Streaming jobs that process incoming N-Triples files and graph change events."""
