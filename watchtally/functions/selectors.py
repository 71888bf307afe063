"""Select series by metric name and label matchers.

>>> select("apiserver_request_total", job="apiserver", code=matches("5.."), instance=PRESENT)
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, forall, lit, when

from watchtally.functions.labels import label
from watchtally.functions.logic import all_of, any_of
from watchtally.functions.patterns import full_match

MATCHER_TYPE = "struct<label:string,op:string,pattern:string>"
_OPS = ("=", "!=", "=~", "!~")
# Strings that need no escaping in either regular expressions or JSON.
_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9_:-]+")


class Condition(NamedTuple):
    """A condition on a label value. A plain string can be used as shorthand for equality."""

    op: str
    pattern: str


def not_equal(value: str) -> Condition:
    return Condition("!=", value)


def matches(pattern: str) -> Condition:
    return Condition("=~", pattern)


def not_matches(pattern: str) -> Condition:
    return Condition("!~", pattern)


def one_of(*values: str) -> Condition:
    """Match any of the given strings exactly, escaping regex metacharacters."""
    literals = [
        value if _LITERAL_PATTERN.fullmatch(value) else re.escape(value)
        for value in values
    ]
    return matches("|".join(literals) if literals else "(?!)")


def none_of(*values: str) -> Condition:
    return not_matches(one_of(*values).pattern)


PRESENT = not_equal("")


@dataclass(frozen=True)
class Matcher:
    """A predicate on one label. ``=~`` and ``!~`` match a regular expression against the entire value."""

    label: str
    op: str
    pattern: str

    def __post_init__(self) -> None:
        if self.op not in _OPS:
            raise ValueError(
                f"matcher on {self.label!r} has op {self.op!r}; expected one of {_OPS}"
            )

    @property
    def negated(self) -> bool:
        return self.op.startswith("!")

    @property
    def literals(self) -> list[str]:
        """The literal strings the pattern matches, or an empty list if it requires regex evaluation."""
        if "~" not in self.op:
            return [self.pattern]
        alternatives = self.pattern.split("|")
        return (
            alternatives
            if all(_LITERAL_PATTERN.fullmatch(alt) for alt in alternatives if alt)
            else []
        )

    def test(self) -> Column:
        value = label(self.label)
        is_match = (
            value.isin(self.literals)
            if self.literals
            else full_match(value, self.pattern)
        )
        return ~is_match if self.negated else is_match

    def screen(self) -> Column:
        """Build a substring prefilter on the raw ``labels`` JSON that never excludes a matching series."""
        if (
            self.negated
            or not self.literals
            or not all(map(_LITERAL_PATTERN.fullmatch, self.literals))
        ):
            return lit(True)
        return any_of(
            col("labels").contains(f'"{literal}"') for literal in self.literals
        )


@dataclass(frozen=True)
class Selector:
    """Selects the series of one metric that satisfy all matchers."""

    metric: str
    matchers: tuple[Matcher, ...] = ()

    @classmethod
    def from_json(cls, json_str: str) -> Selector:
        """Parse a JSON object with ``metric`` and ``matchers``, a list of objects with the fields of ``Matcher``."""
        fields = json.loads(json_str)
        return cls(
            fields["metric"],
            tuple(Matcher(**matcher) for matcher in fields.get("matchers", ())),
        )

    def where(self, **conditions: str | Condition) -> Selector:
        """Return a new selector with additional conditions, keyed by label name."""
        new_matchers = [
            (
                Matcher(name, *condition)
                if isinstance(condition, Condition)
                else Matcher(name, "=", condition)
            )
            for name, condition in conditions.items()
        ]
        return Selector(self.metric, (*self.matchers, *new_matchers))

    def test(self) -> Column:
        """Return whether a row's ``metric`` and ``label_map`` match this selector."""
        return (col("metric") == self.metric) & all_of(
            matcher.test() for matcher in self.matchers
        )

    def screen(self) -> Column:
        """Build a coarse prefilter for ``test`` that needs no JSON parsing and is pushed down to the Parquet scan."""
        return (col("metric") == self.metric) & all_of(
            matcher.screen() for matcher in self.matchers
        )

    def value(self, value: Column | None = None) -> Column:
        """Return the value for matching rows and null otherwise, so one aggregation can cover several metrics."""
        return when(self.test(), col("value") if value is None else value)


def select(metric: str, /, **conditions: str | Condition) -> Selector:
    """Build a selector for ``metric`` from conditions keyed by label name."""
    return Selector(metric).where(**conditions)


def passes_matchers(matchers: Column | str) -> Column:
    """Return whether ``label_map`` satisfies every matcher in an array column of ``MATCHER_TYPE``."""

    def evaluate_matcher(matcher: Column) -> Column:
        value = label(matcher["label"])
        op = matcher["op"]
        pattern = matcher["pattern"]
        is_match = when(op.endswith("~"), full_match(value, pattern)).otherwise(
            value == pattern
        )
        return is_match != op.startswith("!")

    return forall(matchers, evaluate_matcher)
