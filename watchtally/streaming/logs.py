"""Streaming jobs for the log pipeline. None of them keeps state in memory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    octet_length,
    struct,
)

from watchtally.functions.times import utc_day
from watchtally.plans.logs.events import (
    INDEX_PARTITION_COLUMNS,
    index_documents,
    read_inputs,
    with_inputs,
)
from watchtally.session import skippable_timestamps
from watchtally.sinks.daily import DailyTable
from watchtally.sinks.folders import exists, materialized, resolve_output_dir
from watchtally.sinks.tables import Table
from watchtally.sources.log_files import (
    register_log_files,
    stream_log_files,
    get_hidden_log_files,
    list_log_files,
    read_log_files,
)
from watchtally.sources.tables import TableSource, stream_table
from watchtally.streaming.runner import run_stream, parse_interval_seconds

_LINE_KEY = ("node", "file_path", "byte_offset", "ts")
_LINE_SCHEMA = """
    node string, file_path string, byte_offset bigint, ts timestamp, event_id bigint, message string, day date"""
_HIDDEN_LINE_SCHEMA = "node string, file_path string, line string, input_id bigint, tags array<string>, location string"


def log_file_tail(
    spark: SparkSession,
    data: TableSource,
    log_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Tail the text files under ``log_dir`` and write each line to ``tailed_lines`` once per matching input.

    See ``sources.log_files`` for the layout of ``log_dir``, which is listed and read only on the executors. Hidden
    files are loaded outside the stream into ``tailed_hidden_lines``. Returns cumulative line and byte counts per
    input and file.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    inputs = read_inputs(spark, data)
    hidden_lines_table = Table(
        spark, f"{out_dir}/tailed_hidden_lines", _HIDDEN_LINE_SCHEMA
    )
    manifest_path = f"{out_dir}/tailed_files"
    if exists(spark, f"{out_dir}/tailed_lines") and not exists(spark, manifest_path):
        raise ValueError(
            f"without {manifest_path}, the lines in {out_dir} would be read a second time; choose a new folder"
        )

    def discover_new_files() -> None:
        with materialized(list_log_files(spark, log_dir)) as files:
            register_log_files(files, manifest_path)
            matched_files = with_inputs(get_hidden_log_files(files), inputs).select(
                "location"
            )
            with materialized(
                matched_files.subtract(hidden_lines_table.read().select("location"))
            ) as unread_files:
                if not unread_files.isEmpty():
                    hidden_lines_table.append(
                        with_inputs(read_log_files(unread_files, log_dir), inputs)
                    )

    discover_new_files()
    events = with_inputs(stream_log_files(spark, log_dir, manifest_path), inputs).drop(
        "marked"
    )
    output_df = _write_file_stream(
        events, out_dir, "tailed_lines", (), every, discover_new_files
    )
    output_df = output_df.unionByName(hidden_lines_table.read().drop("location"))
    return output_df.groupBy("input_id", "node", "file_path").agg(
        count("*").alias("n_lines"), F.sum(octet_length("line")).alias("n_bytes")
    )


def log_index_stream(
    spark: SparkSession,
    data: TableSource,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse streaming log lines, write each event to its daily index and return a summary per index."""
    out_dir = resolve_output_dir(spark, out_dir)
    events = with_inputs(
        stream_table(spark, data, "log_lines"), read_inputs(spark, data)
    )
    output_df = _write_file_stream(
        index_documents(events),
        out_dir,
        "streamed_indexes",
        INDEX_PARTITION_COLUMNS,
        every,
    )
    return output_df.groupBy("index_name").agg(
        count("*").alias("n_events"),
        count_if("parsed").alias("n_parsed"),
        count_if((col("output") == "container") & ~col("parsed")).alias("n_failed"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def log_resend_dedup_stream(
    spark: SparkSession,
    data: TableSource,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream log lines to ``unique_lines``, deduplicating lines resent by log shippers.

    Duplicates can arrive arbitrarily late, so stateful deduplication would need unbounded state.
    They share an event time, however, so each batch is anti-joined against only the matching day partitions.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    lines = stream_table(spark, data, "log_lines")
    lines_with_day = lines.select(
        *_LINE_KEY, "event_id", "message", utc_day("ts").alias("day")
    )
    table = DailyTable(spark, f"{out_dir}/unique_lines", _LINE_SCHEMA, "day")

    def append_new_lines(batch_df: DataFrame, batch_id: int) -> None:
        earliest = F.min(struct("event_id", "message")).alias("earliest")
        deduplicated = (
            batch_df.groupBy(*reversed(_LINE_KEY), "day")
            .agg(earliest)
            .select(*_LINE_KEY, "earliest.*", "day")
        )
        existing_lines = table.read(batch_df.agg(collect_set("day")).first()[0])
        table.append(
            deduplicated.join(existing_lines, list(_LINE_KEY), "left_anti"), batch_id
        )

    run_stream(
        lines_with_day.writeStream.foreachBatch(append_new_lines),
        out_dir,
        "unique_lines",
        every,
    )
    return table.read().drop("day")


def _write_file_stream(
    df: DataFrame,
    out_dir: str,
    name: str,
    partition_columns: tuple[str, ...],
    every: str | None,
    on_poll: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Write a stream to Spark's file sink, whose metadata log provides exactly-once output, and read it back."""
    spark, path = df.sparkSession, f"{out_dir}/{name}"
    writer = (
        df.hint("rebalance", *partition_columns).writeStream.partitionBy(
            *partition_columns
        )
        if partition_columns
        else df.writeStream
    )
    poll_seconds = parse_interval_seconds(spark, every)
    with skippable_timestamps(spark):
        run_stream(
            writer.format("parquet").option("path", path),
            out_dir,
            name,
            every,
            on_poll,
            poll_seconds,
        )
    return spark.read.schema(df.schema).parquet(path)
