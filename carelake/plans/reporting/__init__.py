"""Named queries for reporting and analytics."""
