"""Label sets of metric series.

A series is identified by ``cluster``, ``metric`` and ``labels``. ``labels`` is compact JSON with sorted
keys, so equal sets serialize identically and the string can be used directly as a grouping or join key.
Operators parse it into the ``label_map`` column only after the samples have been reduced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_zip_with,
    regexp_extract_all,
    size,
    sort_array,
    split,
    to_json,
    transform,
    try_element_at,
    when,
    zip_with,
)

from watchtally.functions.json_text import STRING_MAP, parse_json_object
from watchtally.functions.once import with_column_no_pushdown

SERIES_KEY = ("cluster", "metric", "labels")
LABEL_MAP = "label_map"
_PLACEHOLDER_PATTERN = r"\{\{ \$labels\.(\w+) \}\}"


def with_label_map(df: DataFrame) -> DataFrame:
    """Add ``label_map``, parsed once per row regardless of how many filters and columns reference it."""
    return with_column_no_pushdown(df, LABEL_MAP, parse_json_object("labels"))


def label(name: str | Column, label_map: Column | str = LABEL_MAP) -> Column:
    """Return a label's value, or an empty string if the label is missing."""
    return coalesce(try_element_at(label_map, lit(name)), lit(""))


def label_columns(*names: str) -> list[Column]:
    """Return one column per label, aliased to the label name."""
    return [label(name).alias(name) for name in names]


def create_label_map(**values: Column | str) -> Column:
    """Build a label map from string literals and columns."""
    entries = [lit(part) for entry in values.items() for part in entry]
    return create_map(*entries).cast(STRING_MAP)


def labels_without(*names: str, label_map: Column | str = LABEL_MAP) -> Column:
    """Drop the given labels from the label map."""
    return map_filter(label_map, lambda name, _: ~name.isin(*names))


def labels_only(*names: str, label_map: Column | str = LABEL_MAP) -> Column:
    """Keep only the given labels, ignoring any that are missing."""
    return map_filter(label_map, lambda name, _: name.isin(*names))


def merge_labels(base: Column | str, overrides: Column) -> Column:
    """Merge two label maps, with ``overrides`` taking precedence on duplicate keys."""
    return map_zip_with(base, overrides, lambda _, old, new: coalesce(new, old))


def label_text(label_map: Column | str = LABEL_MAP) -> Column:
    """Format non-empty labels for display as comma-separated ``name=value`` pairs, sorted by name."""
    pairs = transform(
        _sorted_entries(label_map),
        lambda entry: concat(entry["key"], lit("="), entry["value"]),
    )
    return concat_ws(",", pairs)


def label_json(label_map: Column | str = LABEL_MAP) -> Column:
    """Serialize non-empty labels in the JSON format of ``labels``. Unlike ``label_text``, this is unambiguous."""
    # Never null, but coalesce marks it non-nullable so joins do not re-evaluate it in an inferred null filter.
    return coalesce(to_json(map_from_entries(_sorted_entries(label_map))), lit("{}"))


def group_labels(without: Sequence[str]) -> Column:
    """Build a grouping key, aliased to ``labels``, from all labels except those in ``without``."""
    return label_json(labels_without(*without)).alias("labels")


def extend_labels(overrides: Column) -> Column:
    """Merge the ``overrides`` map into the ``labels`` column, parsing the JSON only if the map is non-empty."""
    merged_json = label_json(merge_labels(parse_json_object("labels"), overrides))
    return when(size(overrides) > 0, merged_json).otherwise(col("labels"))


def with_label_text(df: DataFrame) -> DataFrame:
    """Replace the ``labels`` column with ``label_text``, in the same position."""
    return df.withColumn(
        "labels", label_text(parse_json_object("labels"))
    ).withColumnRenamed("labels", "label_text")


def series_name(label_map: Column | str = LABEL_MAP) -> Column:
    """Format the series as ``metric{name="value",...}``. Values are not escaped."""
    entries = _sorted_entries(label_map)
    pairs = transform(
        entries, lambda entry: concat(entry["key"], lit('="'), entry["value"], lit('"'))
    )
    return concat("metric", lit("{"), concat_ws(",", pairs), lit("}"))


def render_template(
    template: Column,
    label_map: Column | str = LABEL_MAP,
    placeholder: str = _PLACEHOLDER_PATTERN,
) -> Column:
    """Replace each ``{{ $labels.NAME }}`` in a template with the label's value. Substitution is not recursive.

    ``placeholder`` overrides the syntax with a regex whose capture group is the label name.
    """

    def append_label_value(literal: Column, name: Column) -> Column:
        return concat(literal, label(name, label_map))

    names = regexp_extract_all(template, lit(placeholder), 1)
    return array_join(
        zip_with(split(template, placeholder), names, append_label_value), ""
    )


def _sorted_entries(label_map: Column | str) -> Column:
    return sort_array(
        F.filter(map_entries(label_map), lambda entry: entry["value"] != "")
    )
