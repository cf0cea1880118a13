"""Definitions and refresh logic for the fifteen bronze, silver and gold tables."""
