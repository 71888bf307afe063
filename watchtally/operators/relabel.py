"""Rewrite and filter label sets using an ordered list of rules."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    create_map,
    lit,
    map_entries,
    map_filter,
    when,
)

from watchtally.functions.labels import LABEL_MAP, label, create_label_map, merge_labels
from watchtally.functions.once import with_column_no_pushdown
from watchtally.functions.patterns import full_match, replace_full_match

METRIC_NAME = "__name__"
_ACTIONS = ("replace", "labelmap", "labeldrop", "keep", "drop")


@dataclass(frozen=True)
class RelabelRule:
    """A single relabelling rule. Its *source* is the values of ``source_labels`` joined by ``separator``.

    - ``replace`` sets ``target_label`` to ``replacement`` where ``regex`` matches the source.
    - ``labelmap`` copies each label whose name matches ``regex`` to the name ``replacement``.
    - ``labeldrop`` removes each label whose name matches ``regex``.
    - ``keep`` and ``drop`` filter rows by whether ``regex`` matches the source.

    The source label ``__name__`` reads the ``metric`` column.
    """

    action: str = "replace"
    source_labels: Sequence[str] = ()
    separator: str = ";"
    regex: str = "(?s)(.*)"
    target_label: str | None = None
    replacement: str = "$1"

    def __post_init__(self) -> None:
        if self.action not in _ACTIONS:
            raise ValueError(
                f"unknown relabel action {self.action!r}; expected one of {_ACTIONS}"
            )
        if self.action == "replace" and not self.target_label:
            raise ValueError("a replace rule needs a target_label")

    def source(self) -> Column:
        metric = coalesce("metric", lit(""))
        values = (
            metric if name == METRIC_NAME else label(name)
            for name in self.source_labels
        )
        return concat_ws(self.separator, *values)


def parse_relabel_rules(text: str) -> list[RelabelRule]:
    """Parse a JSON array of objects into ``RelabelRule`` instances, ignoring any ``note`` field."""
    return [
        RelabelRule(**{name: value for name, value in rule.items() if name != "note"})
        for rule in json.loads(text)
    ]


def relabel(
    df: DataFrame, rules: Sequence[RelabelRule], only_where: Column | None = None
) -> DataFrame:
    """Apply the rules to ``label_map`` in order. ``only_where`` is evaluated once, before the first rule."""
    df = df.withColumn("in_scope", lit(True) if only_where is None else only_where)
    in_scope = col("in_scope")
    for rule in rules:
        if rule.action in ("keep", "drop"):
            df = df.where(
                ~in_scope
                | (full_match(rule.source(), rule.regex) == (rule.action == "keep"))
            )
        else:
            df = with_column_no_pushdown(
                df,
                LABEL_MAP,
                when(in_scope, _rewrite_labels(rule)).otherwise(col(LABEL_MAP)),
            )
    return df.drop("in_scope")


def _rewrite_labels(rule: RelabelRule) -> Column:
    if rule.action == "labeldrop":
        return map_filter(LABEL_MAP, lambda name, _: ~full_match(name, rule.regex))
    if rule.action == "replace":
        value = replace_full_match(rule.source(), rule.regex, rule.replacement)
        return merge_labels(LABEL_MAP, create_label_map(**{rule.target_label: value}))

    def copy_label(labels: Column, entry: Column) -> Column:
        target_name = replace_full_match(entry["key"], rule.regex, rule.replacement)
        return merge_labels(
            labels, create_map(target_name, coalesce(entry["value"], lit("")))
        )

    matching_entries = F.filter(
        map_entries(LABEL_MAP), lambda entry: full_match(entry["key"], rule.regex)
    )
    return aggregate(matching_entries, LABEL_MAP, copy_label)
