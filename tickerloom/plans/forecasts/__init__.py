"""Queries for price forecasts."""
