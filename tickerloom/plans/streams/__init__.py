"""Queries that run a streaming job over all landed data."""
