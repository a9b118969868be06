"""Jobs that land source files and load them into the raw tables."""
