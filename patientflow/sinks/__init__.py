"""Output sinks. Writes are atomic and never overwrite or delete existing data."""
