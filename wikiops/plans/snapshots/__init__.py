"""Jobs that create, validate and query wiki snapshots."""
