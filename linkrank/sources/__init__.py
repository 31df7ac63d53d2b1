"""Readers and writers for link files, title files and the input tables."""
