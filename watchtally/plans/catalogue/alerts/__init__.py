"""Standard alert rules. Alert routes and runbooks depend on their names, thresholds, hold durations and severities."""

from __future__ import annotations
