"""The full build pipeline, from raw tables to expected credit losses."""
