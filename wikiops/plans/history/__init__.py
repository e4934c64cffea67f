"""Revision history analysis: reverts, disputes and trusted editors."""
