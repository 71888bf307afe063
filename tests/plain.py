"""Pure-Python reference implementations of the distributed time series operators, evaluated one window at a time."""

from __future__ import annotations

import json
import math
import re
import statistics
from collections import defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import pairwise

from tests.build import micros

MICROS_PER_SECOND = 1_000_000
Points = list[tuple[int, float]]

AGGREGATES = {
    "sum": sum,
    "avg": statistics.fmean,
    "min": min,
    "max": max,
    "count": len,
    "variance": statistics.pvariance,
    "median": statistics.median,
    "only": lambda values: values[0] if len(values) == 1 else math.nan,
}


def group_by_series(samples: Iterable[Mapping]) -> dict[tuple, Points]:
    """Group distinct finite ``(microseconds, value)`` points by ``(cluster, metric, labels)``, sorted by time."""
    points_by_series = defaultdict(set)
    for row in samples:
        if math.isfinite(row["value"]):
            points_by_series[row["cluster"], row["metric"], row["labels"]].add(
                (micros(row["ts"]), row["value"])
            )
    return {series: sorted(points) for series, points in points_by_series.items()}


def group_by_window(points: Points, window: int, step: int = 300) -> dict[int, Points]:
    """Map each evaluation time ``t`` to the points in ``[t - window, t)``, omitting empty windows."""
    windows = defaultdict(list)
    for ts, value in points:
        first_eval_ts = (
            (ts // (step * MICROS_PER_SECOND) + 1) * step * MICROS_PER_SECOND
        )
        for eval_ts in range(
            first_eval_ts, ts + window * MICROS_PER_SECOND + 1, step * MICROS_PER_SECOND
        ):
            windows[eval_ts].append((ts, value))
    return windows


def counter_increases(points: Points) -> list[float]:
    return [
        curr if curr < prev else curr - prev
        for (_, prev), (_, curr) in pairwise(points)
    ]


def predict_linear_at(points: Points, ts: int) -> Fraction:
    """Evaluate the least-squares regression line at ``ts`` using exact arithmetic."""
    xs, ys = ([Fraction(point[axis]) for point in points] for axis in (0, 1))
    mean_x = sum(xs) / len(xs)
    mean_y = sum(ys) / len(ys)
    slope = sum((x - mean_x) * (y - mean_y) for x, y in zip(xs, ys)) / sum(
        (x - mean_x) ** 2 for x in xs
    )
    return mean_y + slope * (ts - mean_x)


def reduce_window(
    range_fn: str, points: Points, eval_ts: int, window: int, horizon: int = 0
) -> float | None:
    values = [value for _, value in points]
    if range_fn in ("avg", "min", "max"):
        return AGGREGATES[range_fn](values)
    if range_fn == "last":
        return values[-1]
    if range_fn == "changes":
        return float(sum(prev != curr for prev, curr in pairwise(values)))
    if len(points) < 2:
        return None
    if range_fn == "irate":
        return counter_increases(points)[-1] / (
            (points[-1][0] - points[-2][0]) / MICROS_PER_SECOND
        )
    if range_fn == "slope":
        return float(
            predict_linear_at(points, MICROS_PER_SECOND) - predict_linear_at(points, 0)
        )
    if range_fn == "forecast":
        return float(predict_linear_at(points, eval_ts + horizon * MICROS_PER_SECOND))
    return sum(counter_increases(points)) / (window if range_fn == "rate" else 1)


def matches_all(matchers: Iterable[Mapping], labels: Mapping[str, str]) -> bool:
    def matches(op: str, pattern: str, value: str) -> bool:
        return (
            bool(re.fullmatch(pattern, value)) if op.endswith("~") else value == pattern
        )

    return all(
        matches(matcher["op"], matcher["pattern"], labels.get(matcher["label"], ""))
        != matcher["op"].startswith("!")
        for matcher in matchers
    )


def format_labels(labels: Mapping[str, str] | str) -> str:
    label_map = json.loads(labels) if isinstance(labels, str) else labels
    return ",".join(
        f"{name}={value}" for name, value in sorted(label_map.items()) if value
    )
