"""Path and materialization helpers for the cluster's shared file system."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from watchtally.session import skippable_timestamps

SHARED_DIR_SETTING = "spark.checkpoint.dir"
# On a mounted disk, Hadoop spawns a process for every file it creates, and checksum files double the file count.
# Parquet pages already have their own checksums.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

log = logging.getLogger(__name__)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without, and gets a temporary one."""
    checkpoint_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="watchtally-"))
    return spark.sparkContext.getCheckpointDir()


def new_dir_path(spark: SparkSession, prefix: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the shared directory."""
    return f"{parent or get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, which later runs can resume from, or a new path for this run if it is not set."""
    resolved_dir = out_dir or new_dir_path(spark, "output")
    log.info("writing to %s", resolved_dir)
    return resolved_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so they are computed once and survive executor loss.

    The files are deleted when the application exits.
    """
    scratch_dir = new_dir_path(rows.sparkSession, "scratch")
    materialized_df = _write_and_read_back(scratch_dir, rows)
    file_system, hadoop_path = get_fs_and_path(rows.sparkSession, scratch_dir)
    file_system.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files when the block exits, so long-running streams do not leak them."""
    scratch_dir = new_dir_path(rows.sparkSession, "scratch")
    file_system, hadoop_path = get_fs_and_path(rows.sparkSession, scratch_dir)
    try:
        yield _write_and_read_back(scratch_dir, rows)
    finally:
        file_system.delete(hadoop_path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark readers report it."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if the path already exists."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    file_system.create(hadoop_path, False).close()


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``directory`` that match a glob pattern."""
    file_system, glob_path = get_fs_and_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or []
    )


def _write_and_read_back(path: str, rows: DataFrame) -> DataFrame:
    with skippable_timestamps(rows.sparkSession):
        _limit_partitions(rows).write.options(**_NO_CHECKSUM_OPTIONS).parquet(path)
    reader = rows.sparkSession.read.option("parquet.page.verify-checksum.enabled", True)
    return reader.schema(rows.schema).parquet(escape_glob(path))


def _limit_partitions(rows: DataFrame) -> DataFrame:
    """Repartition to two files per core if AQE coalescing is off and there are far more shuffle partitions."""
    conf = rows.sparkSession.conf
    n_files = 2 * rows.sparkSession.sparkContext.defaultParallelism
    coalescing_enabled = (
        conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower() == "true"
    )
    if (
        coalescing_enabled
        or int(conf.get("spark.sql.shuffle.partitions")) <= 4 * n_files
    ):
        return rows
    return rows.repartition(n_files)
