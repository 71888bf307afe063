"""Tables for long-running streams, partitioned by UTC day so that a micro-batch lists only the days it needs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from watchtally.session import skippable_timestamps
from watchtally.sinks.folders import exists, find, escape_glob
from watchtally.sinks.tables import REMOVED_COLUMN, compute_changes, get_latest_changes
from watchtally.sources.tables import create_empty_df

BATCH_COLUMN = "batch"


class DailyTable:
    """A Parquet table partitioned by ``day_column``. Each row records the ID of the micro-batch that wrote it.

    If ``key`` is given, it must include ``day_column``, and reads keep the row from the latest batch for each key.
    An interrupted batch is retried with the same ID and writes the same rows again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        day_column: str,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.day = day_column
        self.key = list(key)
        self.columns = StructType.fromDDL(columns).names
        self._stored = StructType.fromDDL(
            f"{columns}, {BATCH_COLUMN} bigint, {REMOVED_COLUMN} boolean"
        )

    def days(self) -> list[date]:
        return [
            date.fromisoformat(path.rpartition("=")[2])
            for path in find(self.spark, self.path, f"{self.day}=*")
        ]

    def read(
        self, days: Iterable[date] | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Read the current rows for ``days`` (default: all), or their state just before ``before_batch`` if given."""
        partition_paths = (
            f"{self.path}/{self.day}={day}"
            for day in (self.days() if days is None else set(days))
        )
        existing_paths = [
            escape_glob(path) for path in partition_paths if exists(self.spark, path)
        ]
        reader = self.spark.read.schema(self._stored).option("basePath", self.path)
        df = (
            reader.parquet(*existing_paths)
            if existing_paths
            else create_empty_df(self.spark, self._stored)
        )
        if before_batch is not None:
            df = df.where(col(BATCH_COLUMN) < before_batch)
        if self.key:
            df = get_latest_changes(df, self.key, [BATCH_COLUMN])
        return df.where(~col(REMOVED_COLUMN)).select(*self.columns)

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._write(
            df.select(*self.columns, lit(False).alias(REMOVED_COLUMN)), batch_id
        )

    def replace(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Replace ``old_df`` (rows that were current before this batch) with ``new_df``, writing only the changes."""
        self._write(compute_changes(old_df, new_df, self.key), batch_id)

    def _write(self, changes: DataFrame, batch_id: int) -> None:
        batch_df = changes.withColumn(BATCH_COLUMN, lit(batch_id).cast("long")).hint(
            "rebalance", self.day
        )
        with skippable_timestamps(batch_df.sparkSession):
            batch_df.write.mode("append").partitionBy(self.day).parquet(self.path)
