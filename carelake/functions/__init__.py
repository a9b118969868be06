"""Scalar expressions composed from built-in Spark functions."""
