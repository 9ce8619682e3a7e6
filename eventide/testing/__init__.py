"""Helpers to compare job output with reference SQL run by DuckDB."""
