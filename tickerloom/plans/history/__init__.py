"""Queries that load and inspect the bar history."""
