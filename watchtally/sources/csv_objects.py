"""Parse CSV objects whose headers differ from one another.

Spark's CSV reader applies a schema by position and exposes neither the record number nor the raw text
of multiline records. This module splits records and fields with regular expressions instead, staying in
the JVM, and maps fields to columns using each object's own header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    get,
    lit,
    make_valid_utf8,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
)

# An optional quoted part, then anything up to the next comma or line end.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"\G(?:\A\ufeff)?+(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)


def split_csv_records(content: Column) -> Column:
    """Split CSV content into an array of raw records, including the header and skipping empty lines."""
    return regexp_extract_all(
        make_valid_utf8(content.cast("string")), lit(_RECORD_PATTERN), 1
    )


def record_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1),
        _unquote_field,
    )


def parse_csv_records(objects: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per data record: ``record_number``, ``raw_text``, ``well_formed`` and ``columns`` as strings.

    A record is well formed if it has as many fields as its header; otherwise all its ``columns`` are null.
    Empty fields and columns missing from the header are also null. An object with a ``problem`` yields a single row
    with that problem and a null ``record_number``.
    """
    header = col("header")
    records = (
        objects.select(
            "object_name", "problem", split_csv_records(col("content")).alias("records")
        )
        .withColumn("header", record_fields(get("records", 0)))
        .withColumns(
            {
                "width": size(header),
                "places": array(
                    *(array_position(header, name).cast("int") - 1 for name in columns)
                ),
            }
        )
        .select("*", posexplode_outer("records").alias("record_number", "raw_text"))
        .drop("records", "header")
        .where((col("record_number") > 0) | col("problem").isNotNull())
        # An object must be split into records in a single task; rebalance to parallelize the costlier field parsing.
        .hint("rebalance")
        .withColumn("fields", record_fields(col("raw_text")))
    )
    well_formed = size("fields") == col("width")
    cells = transform(
        "places", lambda position: nullif(get("fields", position), lit(""))
    )
    return records.withColumn("cells", when(well_formed, cells)).select(
        "object_name",
        "problem",
        col("record_number").cast("long"),
        "raw_text",
        well_formed.alias("well_formed"),
        *(get("cells", index).alias(name) for index, name in enumerate(columns)),
    )


def _unquote_field(field: Column) -> Column:
    quoted_field_pattern = r'(?s)\A"((?:[^"]++|"")*+)"?+(.*)'
    quoted_text = replace(
        regexp_extract(field, quoted_field_pattern, 1), lit('""'), lit('"')
    )
    trailing_text = regexp_extract(field, quoted_field_pattern, 2)
    return when(field.startswith('"'), concat(quoted_text, trailing_text)).otherwise(
        field
    )
