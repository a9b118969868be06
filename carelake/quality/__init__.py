"""Profiles of the raw tables and data tests on the models."""
