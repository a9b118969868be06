"""Parquet tables with staged writes and atomic commits."""
