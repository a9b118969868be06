"""Predefined reports over the marts, and validated ad hoc SQL for analysts."""
