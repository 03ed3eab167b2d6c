"""Spark MLlib models trained on the account history."""
