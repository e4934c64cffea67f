"""Atomic sinks for tables and documents, so an interrupted job never exposes a partial write."""
