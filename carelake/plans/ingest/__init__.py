"""Named queries that land and load files."""
