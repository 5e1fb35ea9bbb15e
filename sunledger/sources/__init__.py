"""Readers and writers for feeds, CSV directories, catalog tables and mutable tables."""
