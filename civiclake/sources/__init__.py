"""Data sources and storage: the five feeds, CSV landing folders, schema registries and tables."""
