"""Redirect resolution, patrol rule classification and trusted editor analysis."""
