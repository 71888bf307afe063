"""Structured Streaming jobs that process files as they arrive.

Each job checkpoints under ``out_dir`` and resumes from there on restart. By default it processes all
available data, stops and returns its table; with ``every`` it keeps running at that trigger interval.
Arbitrarily late data is accepted, so none of the jobs uses a watermark.
"""
