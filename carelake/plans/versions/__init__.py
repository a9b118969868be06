"""Named queries on the versioned table of drug reactions."""
