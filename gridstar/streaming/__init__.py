"""Structured Streaming loads of newly landed feed files."""
