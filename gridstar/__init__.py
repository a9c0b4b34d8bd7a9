"""Spark jobs that turn raw American-football feeds into an analytics-ready star schema."""
