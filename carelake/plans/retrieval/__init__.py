"""Named queries for report retrieval and vector search."""
