"""Convert log lines to events. All transformations are row-wise and support batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    when,
)

from watchtally.functions.json_text import nested_literal, parse_json_array
from watchtally.functions.patterns import glob_to_regex
from watchtally.functions.times import utc_day
from watchtally.sources.tables import TableSource, collect_config_rows, read_table

# The tag that identifies container logs, and the prefix of every index name.
CONTAINER_TAG = "kubernetes-container"
INDEX_PREFIX = "logstash_"

# Fields of a structured container log line, in order, mapped to the regex that captures each one.
LINE_FIELDS = {
    "log_timestamp": r"(\d{4}-\d\d-\d\dT[0-9:.]+(?:Z|[+-]\d\d:\d\d)?)",
    "log_caller": r"caller=(\S+)",
    "log_level": r"level=([a-zA-Z]+)",
    "log_name": r"name=(\S+)",
    "log_index": r"index=([+-]?\d+)",
    "log_component": r'component="(.*?)"',
    "log_file": r"file=(\S+)",
    "log_group": r"group=(\S+)",
    "log_message": r'msg="(.*)"',
}
LINE_PATTERN = " ".join(LINE_FIELDS.values())
_JAVA_LINE_PATTERN = "(?d)" + LINE_PATTERN
# Matches every message exactly once. All capture groups are empty unless the message contains a structured line.
_FULL_MESSAGE_PATTERN = rf"(?d)\A(?:(?s:.*?){LINE_PATTERN})?+(?s:.*+)"
_INPUT_TYPE = "struct<input_id:bigint,tags:array<string>,marked:boolean>"

INDEX_PARTITION_COLUMNS = ("output", "index_name")


@dataclass(frozen=True)
class LogInput:
    """A log input: a file path glob and the tags applied to every line of the matching files."""

    input_id: int
    path_glob: str
    tags: Sequence[str | None] | None

    @property
    def marked(self) -> bool:
        return CONTAINER_TAG in (self.tags or ())

    def claims(self, path: Column) -> Column:
        """Return whether a path matches the glob. Literal checks reject most paths before the regex is evaluated."""
        prefix, substring, *_ = f"{self.path_glob}*".split("*")
        return (
            path.startswith(prefix)
            & path.contains(substring)
            & path.rlike(glob_to_regex(self.path_glob))
        )


def read_inputs(spark: SparkSession, data: TableSource) -> list[LogInput]:
    inputs = read_table(spark, data, "log_inputs").withColumn(
        "tags", parse_json_array(col("tags"), "string")
    )
    return [LogInput(**row.asDict()) for row in collect_config_rows(inputs)]


def with_inputs(
    lines: DataFrame, inputs: Sequence[LogInput], keep_unclaimed: bool = False
) -> DataFrame:
    """Return one event per line and input matching its ``file_path``, adding ``input_id``, ``tags`` and ``marked``.

    The globs are inlined in the query plan, so tagging needs no join or shuffle.
    """
    match_indices = (
        when(source.claims(col("file_path")), index)
        for index, source in enumerate(inputs)
    )
    explode_fn = explode_outer if keep_unclaimed else explode
    sources = nested_literal(
        [{**vars(source), "marked": source.marked} for source in inputs],
        f"array<{_INPUT_TYPE}>",
    )
    tagged = lines.withColumn(
        "source", explode_fn(array_compact(array(*match_indices).cast("array<int>")))
    )
    tagged = tagged.withColumn("source", get(sources, "source"))
    return tagged.select(
        *lines.columns, "source.input_id", "source.tags", "source.marked"
    )


def has_fields(message: Column) -> Column:
    """Return whether a message contains a structured line; false for null messages."""
    return coalesce(
        _may_have_fields(message) & message.rlike(_JAVA_LINE_PATTERN), lit(False)
    )


def line_fields(message: Column) -> Column:
    """Extract the ``LINE_FIELDS`` of a message's first structured line as an array, or null if there is none."""
    # Fields cannot contain newlines, so a single replacement can delimit them all, avoiding one regex search per field.
    replacement = "\n".join(f"${group}" for group in range(1, len(LINE_FIELDS) + 1))
    delimited = array(regexp_replace(message, _FULL_MESSAGE_PATTERN, replacement))
    extracted = get(array_remove(delimited, "\n" * (len(LINE_FIELDS) - 1)), 0)
    return when(_may_have_fields(message), split(extracted, "\n"))


def line_field(message: Column, name: str) -> Column:
    """Extract one of the ``LINE_FIELDS`` by name, or an empty string if there is no structured line."""
    extracted = regexp_extract(
        message, _JAVA_LINE_PATTERN, list(LINE_FIELDS).index(name) + 1
    )
    return when(_may_have_fields(message), extracted).otherwise("")


def container_id(file_path: Column) -> Column:
    """Extract the container ID from a container log path; null for other paths."""
    suffix = F.substring(file_path, -69, 69)
    is_container_log = file_path.startswith("/var/log/containers/") & suffix.rlike(
        r"\A-[0-9a-f]{64}\.log\z"
    )
    return when(is_container_log, F.substring(file_path, -68, 64))


def index_documents(events: DataFrame) -> DataFrame:
    """Convert events to index documents, including the ``INDEX_PARTITION_COLUMNS`` used for routing.

    Container events (``marked``) are parsed, and their raw message is dropped only on success. They are routed to
    the daily index of their first tag in the ``container`` output; all others to that of the ``default`` output.
    """
    is_container = col("marked")
    fields = col("fields")
    is_parsed = fields.isNotNull()
    source = when(is_container, coalesce(get("tags", 0), lit(""))).otherwise("default")
    day = replace(utc_day("ts").cast("string"), lit("-"), lit("."))
    return events.withColumn(
        "fields", when(is_container, line_fields(col("message")))
    ).select(
        "event_id",
        "input_id",
        when(is_container, "container").otherwise("default").alias("output"),
        concat(lit(INDEX_PREFIX), source, lit("_"), day).alias("index_name"),
        "ts",
        "tags",
        is_parsed.alias("parsed"),
        when(is_parsed | ~is_container, col("ts")).alias("received_at"),
        *(get(fields, index).alias(name) for index, name in enumerate(LINE_FIELDS)),
        when(~is_parsed, col("message")).alias("message"),
    )


def _may_have_fields(message: Column) -> Column:
    return message.contains(' msg="')
