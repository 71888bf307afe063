"""Panel queries for the standard dashboards.

Dashboard variables such as namespace, pod or instance are labels on the results, so one computation covers
all their values. Panels that differ only in a variable's value, or that show the same data as a graph and
as a table, share one entry. Entries are named ``topic/title``; ``dashboards`` defines where each is shown.
"""

from __future__ import annotations
