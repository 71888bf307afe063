"""Muting, routing and notification jobs for the alert reports received by the alert router."""
