"""On-disk storage for a tokenized corpus: range-coded blocks of token ids in ascending ``doc_id`` order.

A store is a directory with two Parquet tables, so it works with any file system and with Spark's commit protocol.

- ``frames``: one row per run of whole documents, with their ``doc_ids``, ``lengths`` and encoded token ``blocks``
  (see ``range_coder``). ``part`` is the partition index; ``start`` is the frame's token offset within its partition.
- ``parts``: the global token offset of each partition. It is written last, so a store without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from watchtally.llm.common.arrays import to_binary_array, lengths_to_offsets
from watchtally.llm.common.batches import Columns, map_batches, rebatch_by_bytes
from watchtally.llm.common.tables import doc_id, with_join_hint, sanitized_text
from watchtally.llm.common.tokens import TOKENIZE_BATCH_BYTES, broadcast_encoder
from watchtally.llm.range_coder import CorruptBlockError, decode_block, encode_block
from watchtally.sinks.folders import escape_glob
from watchtally.sources.tables import create_config_df

_FRAME_SCHEMA = "part int, start long, n_ids long, doc_ids array<long>, lengths array<long>, blocks array<binary>"
_PART_SCHEMA = "part int, part_start long"
_BYTES_PER_PART = 32
# Frames are large and already compressed, so skip compression and check the row group size after every row.
_FRAME_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_size: int = 2**22,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write a new store at ``path``.

    Only ``doc_id`` and ``text`` are read. A null or empty text yields just the end id. Null ids sort first; rows with
    duplicate ids are all written, ordered by a hash of their text. A block holds at most ``block_size`` tokens, so a
    very long document spans several. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_file)

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for batch in rebatch_by_bytes(batches, TOKENIZE_BATCH_BYTES):
            token_ids, offsets = encoder().encode(batch["text"], end_id)
            for doc_start, doc_end in _split_frames(offsets, block_size):
                frame_tokens = token_ids[offsets[doc_start] : offsets[doc_end]]
                yield {
                    "part": [partition_id],
                    "start": [start],
                    "n_ids": [len(frame_tokens)],
                    "doc_ids": [batch["doc_id"][doc_start:doc_end].to_pylist()],
                    "lengths": [np.diff(offsets[doc_start : doc_end + 1])],
                    "blocks": [
                        [
                            encode_block(frame_tokens[i : i + block_size])
                            for i in range(0, len(frame_tokens), block_size)
                        ]
                    ],
                }
                start += len(frame_tokens)

    sort_keys = "doc_id", xxhash64("text")
    sorted_docs = (
        docs.select(doc_id(), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    frames = map_batches(
        sorted_docs.select("doc_id", sanitized_text()), encode_frames, _FRAME_SCHEMA
    )
    frames.write.options(**_FRAME_WRITE_OPTIONS).parquet(f"{path}/frames")

    # Collects only one row per write task.
    part_sizes = sorted(
        _read(spark, path, "frames", _FRAME_SCHEMA)
        .groupBy("part")
        .sum("n_ids")
        .collect()
    )
    part_starts = accumulate((n_tokens for _, n_tokens in part_sizes), initial=0)
    parts = [
        {"part": part, "part_start": start}
        for (part, _), start in zip(part_sizes, part_starts)
    ]
    create_config_df(spark, parts, _PART_SCHEMA).coalesce(1).write.parquet(
        f"{path}/parts"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt block fails the read.
    """

    def decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_index in range(len(batch)):
                (frame,) = batch.slice(row_index, 1).to_pylist()
                token_ids = np.concatenate(
                    [decode_block(block) for block in frame["blocks"]]
                )
                offsets = lengths_to_offsets(np.array(frame["lengths"]))
                if offsets[-1] != len(token_ids):
                    raise CorruptBlockError(
                        "a frame's blocks do not match the lengths of its documents"
                    )
                yield {
                    "doc_id": frame["doc_ids"],
                    "start": frame["part_start"] + frame["start"] + offsets[:-1],
                    "n_tokens": frame["lengths"],
                    "ids": to_binary_array(token_ids, offsets),
                }

    parts = _read(spark, path, "parts", _PART_SCHEMA)
    frames = _read(spark, path, "frames", _FRAME_SCHEMA).join(
        with_join_hint(parts, _BYTES_PER_PART * parts.count()), "part"
    )
    return map_batches(
        frames, decode_frames, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(escape_glob(f"{path}/{table}"))


def _split_frames(offsets: np.ndarray, block_size: int) -> Iterator[tuple[int, int]]:
    """Yield document index ranges that fit in one block. A document larger than a block gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + block_size, "right")) - 1,
        )
        yield start, end
        start = end
