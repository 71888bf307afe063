"""Queries for dashboard tables, graphs and tiles."""
