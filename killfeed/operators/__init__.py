"""DataFrame -> DataFrame steps of the kill-feed jobs."""
