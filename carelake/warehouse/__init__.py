"""The staging models, the marts and the job that publishes them."""
