"""Incremental updates and maintenance for stored tables, without full rebuilds."""
