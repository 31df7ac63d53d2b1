"""Structured Streaming jobs that keep link tables current as records arrive."""
