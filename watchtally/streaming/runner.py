"""Helpers for running streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter


def parse_interval_seconds(spark: SparkSession, every: str | None) -> int | None:
    """Convert an interval such as ``1 minute`` to whole seconds (minimum 1), or return ``None`` if it is unset."""
    if not every:
        return None
    return max(
        1,
        spark.sql(
            "SELECT unix_seconds(timestamp_seconds(0) + CAST(? AS INTERVAL))", [every]
        ).first()[0],
    )


def run_stream(
    writer: DataStreamWriter,
    out_dir: str,
    name: str,
    every: str | None,
    on_poll: Callable[[], None] = lambda: None,
    poll_seconds: int | None = None,
) -> None:
    """Process all available data, or run until stopped if ``every`` is a trigger interval such as ``1 minute``.

    If ``poll_seconds`` is set, ``on_poll`` is called at that interval while the query runs.
    """
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = triggered_writer.option(
        "checkpointLocation", f"{out_dir}/progress/{name}"
    ).start()
    try:
        while poll_seconds and not query.awaitTermination(poll_seconds):
            on_poll()
        query.awaitTermination()
    finally:
        query.stop()
