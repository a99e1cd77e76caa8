"""Queries over stored live quotes."""
