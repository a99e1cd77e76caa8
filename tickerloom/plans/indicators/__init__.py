"""Queries for technical indicators and the screens built on them."""
