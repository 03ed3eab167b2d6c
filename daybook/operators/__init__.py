"""Shared DataFrame operators that are not built into Spark."""
