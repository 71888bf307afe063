"""Parquet tables with atomic writes, so an interrupted job never exposes partial data.

Each write goes to its own ``load=N`` directory, and readers see only the loads that Spark has committed
with a success marker. Nothing is overwritten or deleted. A table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, max_by, struct, when
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from watchtally.functions.logic import all_of
from watchtally.functions.times import floor_to_hour
from watchtally.operators.bundles import bundle_rows, unbundle_rows
from watchtally.session import skippable_timestamps
from watchtally.sinks.connectors import Connector
from watchtally.sinks.folders import exists, find, escape_glob, materialized, touch
from watchtally.sources.tables import create_empty_df

LOAD_COLUMN = "load"
# Tombstone flag: marks a change that deletes a row from a keyed table.
REMOVED_COLUMN = "removed"
# Every read of an unpartitioned keyed table merges the whole table, so it is compacted at this many loads.
MOST_LOADS = 50

_COMPLETE = "_SUCCESS"
_SUPERSEDES = "_SUPERSEDES_EARLIER_LOADS"


class Table:
    """An append-only table, optionally partitioned by the ``partition_by`` columns.

    Rows that differ only in the ``varying`` columns (a timestamp and numeric values) are bundled for the shuffle.
    ``rebalance=False`` skips the shuffle: each task writes one file per partition, which suits a few large partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        varying: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.schema = _to_struct_type(schema)
        self.partition_by = list(partition_by)
        self.varying = list(varying)
        self.rebalance = rebalance
        self._remembered: list[int] | None = None

    def remember_loads(self) -> None:
        """Cache load numbers to avoid repeated directory listings. Safe only for a sole writer, such as a stream."""
        self._remembered = self._numbers()

    def loads(self) -> list[int]:
        """Return the numbers of the committed loads that have not been superseded."""
        active_loads = []
        for number in reversed(self._numbers()):
            if exists(self.spark, f"{self._folder(number)}/{_COMPLETE}"):
                active_loads.append(number)
                if exists(self.spark, f"{self._folder(number)}/{_SUPERSEDES}"):
                    break
        return active_loads[::-1]

    def read(self) -> DataFrame:
        return self.read_loads(self.loads()).drop(LOAD_COLUMN)

    def read_loads(self, load_numbers: Sequence[int]) -> DataFrame:
        """Read the given loads, with each row's load number in the ``load`` column."""
        read_schema = StructType(
            [*self.schema.fields, StructField(LOAD_COLUMN, LongType())]
        )
        if not load_numbers:
            return create_empty_df(self.spark, read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(
            *(escape_glob(self._folder(number)) for number in load_numbers)
        ).select(*read_schema.names)

    def append(self, df: DataFrame) -> int:
        """Atomically write one load and return its number."""
        return self._write(df, self._next_number())

    def append_and_read(self, df: DataFrame) -> DataFrame:
        """Write one load and read it back."""
        return self.read_loads([self.append(df)]).drop(LOAD_COLUMN)

    def append_missing(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append the rows whose key is not already in the table."""
        if not self.loads():
            self.append(df)
            return
        with materialized(df) as incoming_df:
            self.append(
                _anti_join(
                    incoming_df, self.read().where(self.near(incoming_df, key)), key
                )
            )

    def restate(self, df: DataFrame, number: int | None = None) -> int:
        """Atomically replace the table's contents with ``df``. Earlier loads are no longer read and can be deleted."""
        number = max(number or 0, self._next_number())
        # Write the marker first. It only takes effect once the load is committed, which makes the replacement atomic.
        touch(self.spark, f"{self._folder(number)}/{_SUPERSEDES}")
        self._write(df, number)
        if self._remembered is not None:
            self._remembered = [number]
        return number

    def near(self, df: DataFrame, key: Sequence[str]) -> Column:
        """Build a pruning predicate matching the table partitions in ``df`` and, if ``key`` has ``ts``, its hours."""
        pruning_columns = [
            *map(col, self.partition_by),
            *([floor_to_hour("ts")] if "ts" in key else []),
        ]
        if not pruning_columns:
            return lit(True)
        distinct_values = df.agg(*map(collect_set, pruning_columns)).first()
        return all_of(
            column.isin(values)
            for column, values in zip(pruning_columns, distinct_values)
        )

    def _folder(self, number: int) -> str:
        return f"{self.path}/{LOAD_COLUMN}={number}"

    def _numbers(self) -> list[int]:
        """Return the numbers of all loads, committed or not. Superseded loads may be omitted."""
        if self._remembered is not None:
            return self._remembered
        return sorted(
            int(path.rpartition("=")[2])
            for path in find(self.spark, self.path, f"{LOAD_COLUMN}=*")
        )

    def _next_number(self) -> int:
        return max(self._numbers(), default=0) + 1

    def _write(self, df: DataFrame, number: int) -> int:
        if self._remembered is not None:
            self._remembered.append(number)
        df = df.select(*self.schema.names)
        if self.partition_by and self.rebalance:
            df = self._by_folder(df)
        writer = df.write.mode("append").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        with skippable_timestamps(df.sparkSession):
            writer.partitionBy(*self.partition_by).parquet(self._folder(number))
        return number

    def _by_folder(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files while splitting skewed partitions across tasks."""
        if not self.varying:
            return df.hint("rebalance", *self.partition_by)
        bundled_df = bundle_rows(df, self.varying).hint("rebalance", *self.partition_by)
        return unbundle_rows(bundled_df, self.varying).select(*df.columns)


class KeyedTable:
    """A merge-on-read table with one current row per key. Key comparison is null-safe.

    An upsert writes only its input rows, and reads merge the loads by key. The row with the highest
    ``precedence`` values wins, with ties going to the latest load, so upserts are idempotent.
    The ``partition_by`` columns must be non-null and part of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        varying: Sequence[str] = (),
    ):
        self.schema = _to_struct_type(schema)
        self.key = list(key)
        self.precedence = list(precedence)
        changelog_schema = StructType(
            [*self.schema.fields, StructField(REMOVED_COLUMN, BooleanType())]
        )
        self.changes = Table(spark, path, changelog_schema, partition_by, varying)

    def read(self) -> DataFrame:
        """Read the current rows. Filters and semi joins on key columns are pushed down to the file scan."""
        load_numbers = self.changes.loads()
        current_df = self.changes.read_loads(load_numbers)
        if len(load_numbers) > 1:
            current_df = get_latest_changes(
                current_df, self.key, [*self.precedence, LOAD_COLUMN]
            )
        return current_df.where(~col(REMOVED_COLUMN)).select(*self.schema.names)

    def upsert(self, df: DataFrame, forward_to: Connector | None = None) -> None:
        """Upsert ``df`` (at most one row per key), then send it to ``forward_to`` if set. Other keys are unchanged."""
        load_number = self._write(df.withColumn(REMOVED_COLUMN, lit(False)))
        if forward_to:
            forward_to.append(
                self.changes.read_loads([load_number]).select(*self.schema.names)
            )

    def replace(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace ``old_df``, a subset of the current rows, with ``new_df``, writing only the changes."""
        if self.changes.loads():
            self._write(compute_changes(old_df, new_df, self.key))
        else:
            self.upsert(new_df)

    def compact(self) -> None:
        """Write the current rows as one load, so that reads have nothing to merge."""
        self.changes.restate(self.read().withColumn(REMOVED_COLUMN, lit(False)))

    def _write(self, changes: DataFrame) -> int:
        load_number = self.changes.append(changes)
        if not self.changes.partition_by and len(self.changes.loads()) >= MOST_LOADS:
            self.compact()
        return load_number


def append_to_table(
    path: str, df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append ``df`` to the table at ``path`` and read back the appended rows."""
    return Table(df.sparkSession, path, df.schema, partition_by).append_and_read(df)


def restate(path: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the contents of the table at ``path`` with ``df`` and read the table back."""
    table = Table(df.sparkSession, path, df.schema, partition_by)
    table.restate(df)
    return table.read()


def compute_changes(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the inserted and updated rows of ``new_df``, plus ``removed`` tombstones for keys only in ``old_df``."""
    combined_df = old_df.withColumn(REMOVED_COLUMN, lit(True)).unionByName(
        new_df.select(*old_df.columns, lit(False).alias(REMOVED_COLUMN))
    )
    payload = struct(*old_df.drop(*key).columns)
    before = col("before")
    after = col("after")
    before_after_df = combined_df.groupBy(*key).agg(
        F.max(when(col(REMOVED_COLUMN), payload)).alias("before"),
        F.max(when(~col(REMOVED_COLUMN), payload)).alias("after"),
    )
    changed_df = before_after_df.where(~before.eqNullSafe(after)).withColumn(
        "content", coalesce(after, before)
    )
    return changed_df.select(*key, "content.*", after.isNull().alias(REMOVED_COLUMN))


def get_latest_changes(
    changes: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest change for each key, as determined by the ``order_by`` columns."""
    latest_change = max_by(struct(*changes.drop(*key).columns), struct(*order_by))
    return (
        changes.groupBy(*key)
        .agg(latest_change.alias("winner"))
        .select(*key, "winner.*")
    )


def _anti_join(
    new_df: DataFrame, stored_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    join_conditions = [
        col(f"new.{name}").eqNullSafe(col(f"stored.{name}")) for name in columns
    ]
    return new_df.alias("new").join(
        stored_df.alias("stored"), join_conditions, "left_anti"
    )


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
