"""Queries for reports, report emails and the dashboard."""
