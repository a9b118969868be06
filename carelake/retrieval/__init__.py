"""Document retrieval over adverse-event reports, and question answering with citations."""
