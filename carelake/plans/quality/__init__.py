"""Named queries that profile and test the data."""
