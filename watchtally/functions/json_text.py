"""Parse JSON string columns. Input that is malformed or does not match the expected schema is treated as empty."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, create_map, from_json, lit, when

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
STRING_MAP = "map<string,string>"


def parse_json_object(json_col: Column | str) -> Column:
    """Parse a JSON object into a string map. Null input returns an empty map."""
    return coalesce(
        from_json(json_col, STRING_MAP, _STRICT_JSON_OPTIONS),
        create_map().cast(STRING_MAP),
    )


def nested_literal(value: object, data_type: str) -> Column:
    """Convert nested Python lists and dicts to a single literal. Spark parses it once, at planning time."""
    return from_json(lit(json.dumps(value)), data_type)


def parse_json_array(json_col: Column, element_type: str) -> Column:
    """Parse a JSON array into an array of ``element_type``. Null input returns null."""
    array_type = f"array<{element_type}>"
    # Without this check, Spark would parse a top-level object as a single-element array.
    parsed = when(
        json_col.rlike(r"\A\s*\["),
        from_json(json_col, array_type, _STRICT_JSON_OPTIONS),
    )
    return when(json_col.isNotNull(), coalesce(parsed, array().cast(array_type)))
