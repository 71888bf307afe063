"""Apply vectorised Python functions to a DataFrame in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchtally.llm.common.arrays import changes, lengths_to_offsets

# Equal-length arrays or lists, keyed by column name.
Columns = Mapping[str, Any]

# Text bytes per batch: large enough to amortise call overhead, small enough to fit in the CPU cache.
TARGET_BATCH_BYTES = 2**20
# Fixed size added to each row, so that batches of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 128


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting the columns it yields to ``schema``."""
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower()
        == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [
                    _to_arrow_array(columns[field.name], field.type)
                    for field in arrow_schema
                ],
                arrow_schema,
            )

    return df.mapInArrow(map_partition, spark_schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Columns], added_schema: str
) -> DataFrame:
    """Replace the ``text`` column with the columns in ``added_schema``, computed in batches by ``func``."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches):
            yield {
                **dict(zip(batch.schema.names, batch.columns)),
                **func(batch["text"]),
            }

    return map_batches(
        df,
        map_partition,
        StructType([*df.drop("text").schema, *StructType.fromDDL(added_schema)]),
    )


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Call ``func`` with batches of complete groups and their group offsets.

    Unlike ``applyInArrow``, this has no per-group overhead. The caller must bound the group size, and the key
    columns must be non-null integers.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in filter(len, batches):
            combined = pa.concat_batches([*pending, batch])
            starts = np.flatnonzero(
                np.any(
                    [
                        changes(values)
                        for values in columns_to_numpy(combined, *key_cols)
                    ],
                    axis=0,
                )
            )
            if len(starts) > 1:
                yield from func(combined.slice(0, starts[-1]), starts)
            pending = [combined.slice(starts[-1])]
        for last_group in pending:
            yield from func(last_group, np.array([0, len(last_group)]))

    return map_batches(
        df.repartition(*key_cols).sortWithinPartitions(*key_cols), map_partition, schema
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TARGET_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by ``text`` size, ending each batch with the row that reaches or exceeds ``target_bytes``."""
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffer.append(batch.slice(start, end - start))
            remaining_bytes -= offsets[end] - offsets[start]
            start = end
            if remaining_bytes <= 0:
                full_batch = pa.concat_batches(buffer)
                buffer = []
                remaining_bytes = target_bytes
                yield full_batch
    if buffer:
        yield pa.concat_batches(buffer)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named numeric or boolean columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
