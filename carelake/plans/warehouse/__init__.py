"""Named queries that build the staging models and the marts."""
