"""Stream plain text log files that nodes deliver to a shared directory.

Files are stored at ``<log_dir>/<node>/<absolute path>``. Delivered files are immutable, so a growing log
arrives in segments identified by a ``~<number>`` suffix. To support names that a file system cannot store,
``%XX`` escapes are decoded, ``+/`` continues a long name in a subdirectory, and ``@`` may terminate the node name.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    regexp_replace,
    replace,
    substr,
    substring_index,
    try_url_decode,
    when,
)

from watchtally.session import apply_tuning_defaults
from watchtally.sinks.folders import exists, escape_glob, materialized
from watchtally.sources.bucket import Bucket, resolve_filesystem

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches hidden paths: any file or directory name starting with "_" or ".".
_HIDDEN_PATH_PATTERN = r"(?:\A|/)[_.]"
_CHARACTERS_PER_BATCH = 4 * 2**20
_LEDGER = "location string"
_LEDGER_BYTES_PER_BATCH = 64 * 2**20


def list_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """List ``log_dir`` on the executors and return each file's relative path as ``location``."""
    return Bucket(spark, log_dir).listing().withColumnRenamed("object_name", "location")


def register_log_files(files: DataFrame, manifest_path: str) -> None:
    """Append new files to the Parquet manifest, excluding hidden files (see ``get_hidden_log_files``).

    Entries left by an interrupted run are visible both here and to the stream, so no file is registered twice.
    """
    spark = files.sparkSession
    visible_files = files.where(~col("location").rlike(_HIDDEN_PATH_PATTERN))
    if not exists(spark, manifest_path):
        visible_files.write.parquet(manifest_path)
        return
    with materialized(
        visible_files.subtract(
            spark.read.schema(_LEDGER).parquet(escape_glob(manifest_path))
        )
    ) as new_files:
        if not new_files.isEmpty():
            new_files.write.mode("append").parquet(manifest_path)


def stream_log_files(
    spark: SparkSession, log_dir: str, manifest_path: str
) -> DataFrame:
    """Stream ``node``, ``file_path`` and ``line`` from the files added by ``register_log_files``.

    Spark's file stream source tracks every file name on the driver. The stream therefore reads only the
    few manifest files, and the executors open the many log files they list.
    """
    reader = (
        apply_tuning_defaults(spark)
        .readStream.schema(_LEDGER)
        .option("maxBytesPerTrigger", _LEDGER_BYTES_PER_BATCH)
    )
    return read_log_files(reader.parquet(escape_glob(manifest_path)), log_dir).select(
        "node", "file_path", "line"
    )


def get_hidden_log_files(files: DataFrame) -> DataFrame:
    """Return ``location``, ``node`` and ``file_path`` for files with a path component starting with ``_`` or ``.``."""
    return _add_source_columns(files.where(col("location").rlike(_HIDDEN_PATH_PATTERN)))


def read_log_files(files: DataFrame, log_dir: str) -> DataFrame:
    """Read the file at each ``location``, returning ``location``, ``line``, ``node`` and ``file_path`` per line."""
    bucket = Bucket(files.sparkSession, log_dir)
    read_partition = partial(_read_lines, uri=bucket.uri)
    return _add_source_columns(
        bucket.dealt(files.select("location")).mapInArrow(
            read_partition, "location string, line string"
        )
    )


def _read_lines(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_filesystem(uri)
    locations, lines, n_chars = [], [], 0
    for location in (
        location for batch in batches for location in batch["location"].to_pylist()
    ):
        with io.TextIOWrapper(
            file_system.open_input_stream(root + location), "utf-8-sig", "replace"
        ) as stream:
            for line in stream:
                locations.append(location)
                lines.append(line.removesuffix("\n"))
                n_chars += len(location) + len(line)
                if n_chars >= _CHARACTERS_PER_BATCH:
                    yield pa.record_batch({"location": locations, "line": lines})
                    locations, lines, n_chars = [], [], 0
    if lines:
        yield pa.record_batch({"location": locations, "line": lines})


def _add_source_columns(df: DataFrame) -> DataFrame:
    """Add ``node`` and ``file_path`` columns parsed from the relative path in ``location``."""
    joined_path = replace("location", lit("+/"))
    return (
        df.withColumn(
            "node", substring_index(substring_index(joined_path, "/", 1), "@", 1)
        )
        .withColumn(
            "file_path",
            regexp_replace(
                substr(joined_path, length("node") + 1), r"\A@|~[0-9]++\z", ""
            ),
        )
        .withColumns(
            {name: _percent_decode(col(name)) for name in ("node", "file_path")}
        )
    )


def _percent_decode(text: Column) -> Column:
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return coalesce(when(text.contains("%"), decoded), text)
