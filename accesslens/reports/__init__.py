"""Read-only analyses of the logs, the store and the wide table."""
