"""Logs: tagging lines by input, extracting their fields and routing them to daily indexes."""
