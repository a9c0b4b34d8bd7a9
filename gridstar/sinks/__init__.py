"""Stored star-schema tables and file exports."""
