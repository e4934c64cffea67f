"""Read wiki tables from files, streams and database replicas."""
