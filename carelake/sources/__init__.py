"""Readers that turn input tables, CSV files and JSON pages into DataFrames."""
