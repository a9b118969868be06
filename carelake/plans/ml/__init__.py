"""Named queries that train, evaluate and apply the models."""
