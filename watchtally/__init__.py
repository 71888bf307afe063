"""Spark jobs for operations data: payroll sheets, log lines, metric samples and alerts."""

__version__ = "0.1.0"
