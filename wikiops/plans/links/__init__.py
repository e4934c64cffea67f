"""Orphan detection and article link analysis."""
