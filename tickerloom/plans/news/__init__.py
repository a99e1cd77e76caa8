"""Queries for news sentiment."""
