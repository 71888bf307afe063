"""Pack documents into training sequences using best-fit decreasing bin packing (Ding et al., 2024)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, octet_length, substring

from watchtally.llm.common.arrays import (
    to_binary_array,
    explode_indices,
    to_list_array,
    mix64,
    lengths_to_offsets,
    segment_sums,
)
from watchtally.llm.common.batches import (
    ROW_OVERHEAD_BYTES,
    Columns,
    map_batches,
    rebatch_by_bytes,
)
from watchtally.llm.common.tables import doc_id, text_bytes, sanitized_text
from watchtally.llm.common.tokens import (
    TOKEN_ID_DTYPE,
    TOKENIZE_BATCH_BYTES,
    broadcast_encoder,
)

SEQUENCES_SCHEMA = """
    sequence_id long, n_tokens long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""

_IDS_PER_BATCH = 2**20
# Size partitions slightly below one pool so that tasks rarely overflow into a second pool.
_POOL_FILL_RATIO = 0.85


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    pad_id: int = 0,
    pool_bytes: int = TOKENIZE_BATCH_BYTES,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and pack the tokens into sequences of at most ``window`` tokens.

    Only documents longer than the window are split, into full windows plus a remainder. Rows are distributed evenly
    into pools of up to roughly ``pool_bytes`` of text. Within a pool, pieces are assigned, longest first, to the
    fullest sequence with enough capacity. Ties in length are broken by ``doc_id``.

    Returns one row per sequence. ``ids`` holds little-endian uint32 token ids, padded to the window with ``pad_id``
    unless ``n_tokens`` is a power of two. ``pieces`` maps document token ranges to their offsets in the sequence.
    ``sequence_id`` is unique but not consecutive, and is unrelated to piece length.

    Only ``doc_id`` and ``text`` are read. A null or empty text produces just ``end_id``. Rows with null or duplicate
    ids are still packed, and empty input produces no sequences.
    """
    if window < 1:
        raise ValueError("window must be positive")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        next_id = TaskContext.get().partitionId() << 32
        for pool in rebatch_by_bytes(batches, pool_bytes):
            for sequences in _pack_pool(
                pool["doc_id"], *encoder().encode(pool["text"], end_id), window, pad_id
            ):
                yield {
                    "sequence_id": next_id + np.arange(len(sequences["ids"])),
                    **sequences,
                }
                next_id += len(sequences["ids"])

    n_bytes = (
        docs.agg(F.sum(octet_length(text_bytes()) + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    partitioned = docs.select(doc_id(), sanitized_text()).repartition(
        1 + int(n_bytes / (_POOL_FILL_RATIO * pool_bytes))
    )
    return map_batches(
        partitioned.sortWithinPartitions("doc_id", "text"),
        pack_partition,
        SEQUENCES_SCHEMA,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_sequences`` output into one row per piece, each with its slice of the sequence's ``ids``."""
    ids = substring(
        "ids",
        col("offset") * TOKEN_ID_DTYPE.itemsize + 1,
        col("length") * TOKEN_ID_DTYPE.itemsize,
    ).alias("ids")
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    return pieces.select(
        "doc_id", "start", "length", ids, "doc_tokens", "sequence_id", "offset"
    )


class OpenWindows:
    """Partially filled windows, indexed by remaining capacity in a segment tree."""

    def __init__(self, window: int):
        self._first_leaf = 1 << window.bit_length()
        # Each node stores the maximum remaining capacity in its subtree, or 0 if it has no windows.
        self._tree = [0] * (2 * self._first_leaf)
        self._by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, window_id: int, capacity: int) -> None:
        if capacity:
            self._by_room[capacity].append(window_id)
            self._set(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` and return its id and remaining capacity, or None if none fits."""
        tree, node = self._tree, 1
        if tree[node] < length:
            return None
        while node < self._first_leaf:
            node = 2 * node + (tree[2 * node] < length)
        capacity = tree[node]
        if len(self._by_room[capacity]) == 1:
            self._set(capacity, 0)
        return self._by_room[capacity].pop(), capacity

    def _set(self, capacity: int, value: int) -> None:
        tree = self._tree
        node = self._first_leaf + capacity
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node >>= 1


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's window id and offset within that window. Lengths must be between 1 and ``window``."""
    window_ids, offsets = np.empty((2, len(lengths)), np.int64)
    open_windows, n_windows = OpenWindows(window), 0
    order = np.argsort(-lengths, kind="stable")
    for piece_index, length in zip(order.tolist(), lengths[order].tolist()):
        window_id, capacity = open_windows.take_tightest(length) or (n_windows, window)
        n_windows = max(n_windows, window_id + 1)
        window_ids[piece_index], offsets[piece_index] = window_id, window - capacity
        open_windows.add(window_id, capacity - length)
    return window_ids, offsets


def _pack_pool(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    window: int,
    pad_id: int,
) -> Iterator[Columns]:
    doc_tokens = np.diff(doc_offsets)
    doc_indices, ordinals = explode_indices(-(-doc_tokens // window))
    starts = ordinals * window
    lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
    window_ids, offsets = best_fit_decreasing(lengths, window)

    # Windows are created in descending order of piece length, so permute them to avoid biasing the training order.
    window_ids = np.argsort(mix64(np.arange(window_ids.max() + 1)))[window_ids]
    order = np.lexsort((offsets, window_ids))
    source_offsets = (doc_offsets[doc_indices] + starts)[order]
    fields = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_tokens[doc_indices],
        offsets,
    ]
    pieces = pa.StructArray.from_arrays(
        fields, ["doc_id", "start", "length", "doc_tokens", "offset"]
    ).take(order)
    bounds = lengths_to_offsets(np.bincount(window_ids))
    batch_size = max(1, _IDS_PER_BATCH // window)
    for batch_start in range(0, len(bounds) - 1, batch_size):
        batch_bounds = bounds[batch_start : batch_start + batch_size + 1]
        batch_slice = slice(batch_bounds[0], batch_bounds[-1])
        yield _build_sequences(
            pieces[batch_slice],
            batch_bounds - batch_bounds[0],
            source_offsets[batch_slice],
            token_ids,
            window,
            pad_id,
        )


def _build_sequences(
    pieces: pa.StructArray,
    bounds: np.ndarray,
    source_offsets: np.ndarray,
    token_ids: np.ndarray,
    window: int,
    pad_id: int,
) -> Columns:
    """Build one sequence from the pieces between each pair of ``bounds``, copying tokens from ``source_offsets``."""
    lengths = pieces.field("length").to_numpy()
    n_tokens = segment_sums(lengths, bounds)
    sequence_offsets = lengths_to_offsets(
        np.where(np.bitwise_count(n_tokens) == 1, n_tokens, window)
    )
    target_offsets = (
        np.repeat(sequence_offsets[:-1], np.diff(bounds))
        + pieces.field("offset").to_numpy()
    )
    packed_ids = np.full(sequence_offsets[-1], pad_id, TOKEN_ID_DTYPE)
    for source, target, length in zip(
        source_offsets.tolist(), target_offsets.tolist(), lengths.tolist()
    ):
        packed_ids[target : target + length] = token_ids[source : source + length]
    return {
        "n_tokens": n_tokens,
        "ids": to_binary_array(packed_ids, sequence_offsets),
        "pieces": to_list_array(pieces, bounds),
    }
