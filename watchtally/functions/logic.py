"""Predicates and conditional expressions built from Python collections."""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, get, lit, when

from watchtally.functions.json_text import nested_literal

Setting = TypeVar("Setting", bound=Hashable)


def any_of(predicates: Iterable[Column]) -> Column:
    return reduce(operator.or_, predicates, lit(False))


def all_of(predicates: Iterable[Column]) -> Column:
    return reduce(operator.and_, predicates, lit(True))


def isin_numbers(column: str, values: Iterable[int]) -> Column:
    """Build an ``IN`` predicate for a long list of integers, avoiding the per-value JVM calls of ``isin``."""
    in_list = ", ".join(f"{value:d}" for value in values)
    return expr(f"{column} IN ({in_list})") if in_list else lit(False)


def isin_strings(column: str, values: Iterable[str]) -> Column:
    """Build an ``IN`` predicate for a long list of strings, avoiding the per-value JVM calls of ``isin``."""
    in_list = ", ".join(f"string(x'{value.encode().hex()}')" for value in values)
    return expr(f"{column} IN ({in_list})") if in_list else lit(False)


def lookup_setting(
    column: str, settings: Mapping[int, object], data_type: str
) -> Column:
    """Look up a setting by the small integer key in ``column``. The plan does not grow with the number of settings."""
    lookup_array = [settings.get(key) for key in range(max(settings, default=-1) + 1)]
    return get(nested_literal(lookup_array, f"array<{data_type}>"), col(column))


def branch_by_setting(
    column: str,
    settings: Mapping[int, Setting],
    build_expr: Callable[[Setting], Column],
) -> Column:
    """Apply ``build_expr`` to the setting for the key in ``column``, with one branch per distinct setting."""
    keys_by_setting: dict[Setting, list[int]] = defaultdict(list)
    for key, setting in settings.items():
        keys_by_setting[setting].append(key)
    if len(keys_by_setting) == 1:
        return build_expr(*keys_by_setting)
    return coalesce(
        *(
            when(isin_numbers(column, keys), build_expr(setting))
            for setting, keys in keys_by_setting.items()
        )
    )
