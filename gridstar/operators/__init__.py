"""DataFrame-to-DataFrame steps of the feed jobs."""
