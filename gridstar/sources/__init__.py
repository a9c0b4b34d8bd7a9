"""Scans of the landed sports feeds."""
