"""Queries over requests and landed feeds."""
