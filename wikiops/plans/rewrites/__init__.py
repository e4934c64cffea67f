"""Bulk edits to page text."""
