"""Expire samples that are older than the retention period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_if,
    inline,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from watchtally.functions.labels import SERIES_KEY
from watchtally.functions.points import POINTS
from watchtally.functions.times import DAY, floor_to_hour, utc_day
from watchtally.operators.chunks import pack_chunks
from watchtally.sinks.folders import materialized, resolve_output_dir
from watchtally.sinks.samples import SAMPLE_SCHEMA
from watchtally.sinks.tables import Table, compute_changes
from watchtally.sources.samples import with_small_tasks, read_samples
from watchtally.sources.tables import TableSource

RETENTION = 10 * DAY

_REPORT_SCHEMA = "metric string, sample_day date, n_kept bigint, n_expired bigint, oldest_kept timestamp, checksum bigint"


def retained_samples(spark: SparkSession, out_dir: str) -> Table:
    """Return the table that ``sample_retention`` maintains under ``out_dir``, partitioned by UTC day."""
    schema = f"{SAMPLE_SCHEMA}, received_at timestamp"
    return Table(
        spark, f"{out_dir}/retained_samples", schema, ["sample_day"], rebalance=False
    )


@with_small_tasks(read_samples)
def sample_retention(
    spark: SparkSession,
    data: TableSource,
    out_dir: str | None = None,
    retention: int = RETENTION,
) -> DataFrame:
    """Write the deduplicated samples within ``retention`` seconds of the latest sample to ``retained_samples``.

    The job works on a materialized copy and never modifies its input. It returns the ``retention_report`` table of
    retained and expired sample counts per metric and day. If the report, including its checksum of retained samples,
    matches the previous run, nothing under ``out_dir`` is modified. Otherwise the store is overwritten atomically.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    report_table = Table(spark, f"{out_dir}/retention_report", _REPORT_SCHEMA)
    # Chunking by series and hour removes duplicates early and co-locates each series' samples.
    chunks = pack_chunks(
        read_samples(spark, data).withColumn("hour", floor_to_hour("ts")),
        ("ts", "value", "received_at"),
    )

    with materialized(chunks.select(*SERIES_KEY, inline(POINTS))) as samples:
        max_ts_micros = samples.agg(zeroifnull(F.max(unix_micros("ts")))).first()[0]
        is_retained = col("ts") >= timestamp_micros(
            lit(max_ts_micros - retention * 1_000_000)
        )
        samples_with_day = samples.withColumn("sample_day", utc_day("ts"))
        report = samples_with_day.groupBy("metric", "sample_day").agg(
            count_if(is_retained).alias("n_kept"),
            count_if(~is_retained).alias("n_expired"),
            F.min(when(is_retained, col("ts"))).alias("oldest_kept"),
            bit_xor(when(is_retained, xxhash64(*samples.columns))).alias("checksum"),
        )
        store = retained_samples(spark, out_dir)
        is_in_sync = report_table.loads() and report_table.loads() == store.loads()
        if (
            not is_in_sync
            or not compute_changes(
                report_table.read(), report, ["metric", "sample_day"]
            ).isEmpty()
        ):
            # Reuse the store's load number so later runs can check that the report is in sync with it.
            report_table.restate(
                report, number=store.restate(samples_with_day.where(is_retained))
            )
    return report_table.read().drop("checksum")
