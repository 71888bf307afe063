"""Data sinks. Writers never overwrite or delete existing data."""
