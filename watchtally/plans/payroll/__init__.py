"""Payroll jobs that compute monthly pay from timesheet lines, workbooks and CSV files."""
