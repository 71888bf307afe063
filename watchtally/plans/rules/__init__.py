"""Recording and threshold rules defined in configuration tables."""
