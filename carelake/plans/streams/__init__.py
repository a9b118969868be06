"""Named queries that run the streaming jobs."""
