"""Models that prioritize work for manual review."""
