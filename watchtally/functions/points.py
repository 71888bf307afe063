"""Range functions over ``points``: the distinct ``(ts, value)`` samples of one series in one window, sorted by time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_remove,
    col,
    lit,
    size,
    transform,
    try_divide,
    try_element_at,
    unix_micros,
    when,
    zip_with,
)

from watchtally.functions.times import seconds_between

POINTS = "points"


def counter_growth(before: Column, after: Column) -> Column:
    """Return the increase between two counter values. A decrease is treated as a reset to zero and returns ``after``."""
    return when(after < before, after).otherwise(after - before)


def pair_rate(before: Column, after: Column) -> Column:
    """Return the per-second counter rate between two points."""
    return try_divide(
        counter_growth(before["value"], after["value"]),
        seconds_between(before["ts"], after["ts"]),
    )


def count() -> Column:
    return size(POINTS).cast("long")


def has_multiple_points() -> Column:
    return size(POINTS) >= 2


def first() -> Column:
    return try_element_at(POINTS, lit(1))


def last() -> Column:
    return try_element_at(POINTS, lit(-1))


def latest() -> Column:
    return last()["value"]


def mean_value() -> Column:
    return _array_sum(_values()) / size(POINTS)


def min_value() -> Column:
    return array_min(_values())


def max_value() -> Column:
    return array_max(_values())


def increase() -> Column:
    """Return the counter increase from the first point to the last, without extrapolation; null for a single point."""
    return when(has_multiple_points(), _array_sum(_map_adjacent_pairs(counter_growth)))


def instant_rate() -> Column:
    """Return the per-second counter rate between the last two points; null for a single point."""
    return pair_rate(try_element_at(POINTS, lit(-2)), last())


def count_resets() -> Column:
    return _count_pairs(lambda before, after: after < before)


def changes() -> Column:
    return _count_pairs(lambda before, after: after != before)


def slope() -> Column:
    """Return the least-squares slope per second; exactly 0 if all values are equal, and null for a single point."""
    offsets = transform(
        POINTS, lambda point: unix_micros(point["ts"]) - unix_micros(first()["ts"])
    )

    def fit_slope(offset_sum: Column) -> Column:
        centered_offsets = transform(
            offsets, lambda offset: offset - offset_sum / size(POINTS)
        )
        sum_xy = _array_sum(
            zip_with(
                centered_offsets,
                POINTS,
                lambda x, point: x * (point["value"] - first()["value"]),
            )
        )
        return (
            try_divide(sum_xy, _array_sum(transform(centered_offsets, lambda x: x * x)))
            * 1e6
        )

    return aggregate(offsets, lit(0.0), lambda acc, offset: acc + offset, fit_slope)


def _values() -> Column:
    return col(POINTS)["value"]


def _map_adjacent_pairs(func: Callable[[Column, Column], Column]) -> Column:
    n_pairs = size(POINTS) - 1
    return zip_with(
        F.slice(_values(), 1, n_pairs), F.slice(_values(), 2, n_pairs), func
    )


def _count_pairs(predicate: Callable[[Column, Column], Column]) -> Column:
    return size(array_remove(_map_adjacent_pairs(predicate), False)).cast("long")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
