"""Read English questions as requests on the reporting views, and answer them all at once."""
