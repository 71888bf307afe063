"""Distributed listing and reading of bucket objects.

Spark's file readers skip empty files and names starting with ``_`` or ``.``, and keep the full file listing on the
driver. Buckets are therefore accessed on the executors through ``pyarrow.fs``, which reads its credentials from the
executor environment.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from watchtally.session import apply_tuning_defaults
from watchtally.sinks.folders import get_fs_and_path, qualify_path
from watchtally.sources.tables import create_config_df

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING_SCHEMA = pa.schema({"object_name": pa.string(), "is_folder": pa.bool_()})
_OBJECT_SCHEMA = pa.schema(
    {"object_name": pa.string(), "content": pa.binary(), "problem": pa.string()}
)
# Number of directory levels to expand and repartition before each task lists its subtrees recursively.
_LISTING_FANOUT_DEPTH = 2
_BYTES_PER_BATCH = 16 * 2**20
_OBJECTS_PER_BATCH = 4096


@dataclass(frozen=True)
class Bucket:
    """A directory on a shared disk, S3, GCS, Azure or HDFS. Object names are paths relative to it."""

    spark: SparkSession
    folder: str

    @property
    def uri(self) -> str:
        """The directory URI in the form ``pyarrow.fs`` expects."""
        uri = (
            get_fs_and_path(self.spark, qualify_path(self.spark, self.folder))[1]
            .toUri()
            .toASCIIString()
        )
        return f"s3:{uri.removeprefix('s3a:')}" if uri.startswith("s3a:") else uri

    def listing(self) -> DataFrame:
        """Return the ``object_name`` of every object, including hidden ones."""
        schema = from_arrow_schema(_LISTING_SCHEMA)
        entries = create_config_df(
            apply_tuning_defaults(self.spark),
            [{"object_name": "", "is_folder": True}],
            schema.toDDL(),
        )
        for _ in range(_LISTING_FANOUT_DEPTH):
            entries = self.dealt(
                entries.mapInArrow(
                    partial(_expand_dirs, uri=self.uri, recursive=False), schema
                )
            )
        return entries.mapInArrow(
            partial(_expand_dirs, uri=self.uri, recursive=True), schema
        ).select("object_name")

    def read_all(self, suffix: str) -> DataFrame:
        """Return ``object_name`` and either ``content`` or ``problem`` for objects whose names end in ``suffix``."""
        return self._read(self.listing().where(col("object_name").endswith(suffix)))

    def read_named(self, names: Sequence[str]) -> DataFrame:
        """Read the objects in ``names`` without listing the bucket. The output schema matches ``read_all``."""
        rows = ({"object_name": name} for name in set(names))
        return self._read(
            create_config_df(
                apply_tuning_defaults(self.spark), rows, "object_name string"
            )
        )

    def dealt(self, names_df: DataFrame) -> DataFrame:
        """Repartition names evenly across all cores, since their size does not reflect the cost of processing them."""
        return names_df.repartition(self.spark.sparkContext.defaultParallelism)

    def _read(self, names_df: DataFrame) -> DataFrame:
        return self.dealt(names_df).mapInArrow(
            partial(_fetch_objects, uri=self.uri), from_arrow_schema(_OBJECT_SCHEMA)
        )


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the file system for a ``Bucket.uri`` and the path prefix to prepend to object names."""
    file_system, root = FileSystem.from_uri(uri)
    return file_system, f"{root.rstrip('/')}/"


def _expand_dirs(
    batches: Iterator[pa.RecordBatch], uri: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each directory with its entries, passing files through unchanged."""
    file_system, root = resolve_filesystem(uri)
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder).cast(_LISTING_SCHEMA)
        for folder in batch["object_name"].filter(is_folder).to_pylist():
            entries = file_system.get_file_info(
                FileSelector(root + folder, recursive=recursive)
            )
            is_dir_by_name = {
                entry.path[len(root) :]: entry.type == FileType.Directory
                for entry in entries
            }
            names = [
                name
                for name in is_dir_by_name
                if not (recursive and is_dir_by_name[name])
            ]
            yield pa.record_batch(
                [names, [is_dir_by_name[name] for name in names]], _LISTING_SCHEMA
            )


def _fetch_objects(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_filesystem(uri)
    rows, n_bytes = [], 0
    for name in (
        name for batch in batches for name in batch["object_name"].to_pylist()
    ):
        rows.append({"object_name": name, **_try_read_object(file_system, root, name)})
        n_bytes += len(rows[-1].get("content", b""))
        if n_bytes >= _BYTES_PER_BATCH or len(rows) == _OBJECTS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, _OBJECT_SCHEMA)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _OBJECT_SCHEMA)


def _try_read_object(
    file_system: FileSystem, root: str, name: str
) -> dict[str, bytes | str]:
    """Return an object's ``content``, or a ``problem`` for an invalid name or a missing, forbidden or empty object.

    Other errors may be transient, so they fail the task and let Spark retry it.
    """
    if {"", ".", ".."} & set(name.split("/")):
        return {"problem": "not a name within the bucket"}
    if not file_system.get_file_info(root + name).is_file:
        return {"problem": "missing"}
    try:
        with file_system.open_input_file(root + name) as stream:
            content = stream.read()
    except PermissionError:
        return {"problem": "access denied"}
    return {"content": content} if content else {"problem": "empty"}
