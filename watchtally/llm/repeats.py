"""Exact substring deduplication using suffix arrays (based on Lee et al., 2022).

A corpus-wide suffix array does not fit on one machine. Identical windows share an anchor (see ``anchors``), so the
work can be partitioned by anchor instead:

1. Split texts into segments and shuffle only their positions and hashes.
2. Drop segments whose anchor occurs only once in the corpus, since they cannot contain a repeat. Deduplicate the rest,
   keeping the occurrence count as a weight.
3. Group the remaining segments by anchor and sort their suffixes. A window is repeated if the suffixes that share it,
   according to the LCP array, have a total weight of at least two.
4. Recurse with longer anchors on skewed groups, where many distinct segments share an anchor (e.g. near boilerplate).
   The longest anchor is the window itself, so every large group is eventually split and none is truncated.

Two segments are considered identical if two independent 64-bit hashes match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from watchtally.llm.anchors import Segmenter
from watchtally.llm.common.arrays import flatten_bytes, changes, explode_indices
from watchtally.llm.common.batches import (
    Columns,
    map_batches,
    map_groups,
    columns_to_numpy,
    rebatch_by_bytes,
)
from watchtally.llm.common.tables import (
    Materializer,
    row_key,
    scratch_tables,
    aggregate_for_join,
    text_bytes,
)
from watchtally.llm.suffix_array import lcp_array, suffix_array
from watchtally.sinks.folders import materialize

_SEGMENT_KEY = ["anchor", "digest"]
_BYTES_PER_ARRAY = 2**17
# Prevents runs of the same byte from merging across segments, which would needlessly slow down suffix sorting.
_SEPARATOR = 0xFF


def mark_repeats(
    docs: DataFrame,
    window: int = 400,
    whole_characters: bool = False,
    most_segments: int = 256,
) -> DataFrame:
    """Mark every byte covered by a substring of ``window`` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries, but may occur within one document and
    may overlap. Every occurrence is marked, including the first. ``most_segments`` limits the number of segments
    sorted together and does not affect the result.

    Returns every row of ``docs`` with two columns added or replaced: ``spans``, the maximal repeated ranges as
    ``start`` and ``end`` byte offsets, and ``rest``, the bytes outside those ranges. With ``whole_characters``,
    ``rest`` also excludes partial characters left at span boundaries.

    Null texts are treated as empty. Ids may be null or duplicated, and duplicate rows count as repeats of each other.
    Empty input produces empty output.
    """
    if window < 1 or most_segments < 1:
        raise ValueError("window and most_segments must be positive")
    texts = docs.select(
        row_key().alias("key"), text_bytes(), lit(1).cast("long").alias("copies")
    )
    anchor_lengths = sorted({max(1, window // 4), window - window // 12, window})
    with scratch_tables(docs.sparkSession) as store:
        runs = _find_repeated_windows(
            texts, window, anchor_lengths, most_segments, store
        )
        spans = _merge_ranges(
            runs.withColumn("end", col("end") + (window - 1))
        ).groupBy("key")
        spans_by_key = materialize(
            spans.agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
        )

    keyed_docs = docs.select(struct("*").alias("row"), row_key().alias("key"))
    marked = keyed_docs.join(spans_by_key, "key", "left").select(
        "row", "row.text", "spans"
    )
    remove_spans_udf = arrow_udf(
        lambda text, spans: _remove_spans(text, spans, whole_characters), "binary"
    )
    # Pass null to the UDF for texts without repeats, so that they stay in the JVM.
    remaining_bytes = coalesce(
        remove_spans_udf(when(col("spans").isNotNull(), text_bytes()), "spans"),
        text_bytes(),
    )
    other_columns = (
        col("row")[name].alias(name) for name in docs.drop("spans", "rest").columns
    )
    return marked.select(
        *other_columns,
        coalesce("spans", array()).alias("spans"),
        remaining_bytes.alias("rest"),
    )


def remove_repeats(docs: DataFrame, window: int = 400) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from ``text``, leaving other columns unchanged.

    Characters partially covered by a span are removed entirely. Fully repeated texts become empty, and texts without
    repeats, including nulls, pass through unchanged.
    """
    other_columns = struct("*").dropFields("text").alias("others")
    marked = mark_repeats(
        docs.select("doc_id", "text", other_columns), window, whole_characters=True
    )
    text = when(col("text").isNotNull(), col("rest").cast("string"))
    return marked.select(
        *(
            (text if name == "text" else col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` ranges per key. Input ranges must not be nested."""
    window_spec = Window.partitionBy("key").orderBy("start")
    starts_new_range = col("start") > lag("end", default=-1).over(window_spec)
    numbered = ranges.withColumn("opens", starts_new_range).withColumn(
        "number", count_if("opens").over(window_spec)
    )
    return numbered.groupBy("key", "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> pa.Array:
    def strip_spans(text: bytes, text_spans: list[dict[str, int]]) -> bytes:
        bounds = [
            0,
            *(span[field] for span in text_spans for field in ("start", "end")),
            len(text),
        ]
        parts = (text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    return pa.array(
        [
            text and strip_spans(text, text_spans)
            for text, text_spans in zip(texts.to_pylist(), spans.to_pylist())
        ],
        pa.binary(),
    )


def _find_repeated_windows(
    texts: DataFrame,
    window: int,
    anchor_lengths: Sequence[int],
    most_segments: int,
    store: Materializer,
) -> DataFrame:
    """Given texts (key, text, copies), return the runs (key, start, end) of offsets where a repeated window starts."""
    anchor_length, *remaining_lengths = anchor_lengths
    segments = store(_split_segments(texts, window, anchor_length))
    anchor_counts = aggregate_for_join(
        segments, "anchor", F.sum(col("copies") + col("recurs").cast("int")).alias("n")
    )
    candidates = store(
        segments.join(anchor_counts.where(col("n") > 1), "anchor", "left_semi")
    )

    deduplicated = candidates.groupBy(*_SEGMENT_KEY).agg(
        F.sum("copies").alias("copies"),
        F.min(struct("key", "start", "n_windows")).alias("source"),
    )
    is_skewed = (count("*") > most_segments) & lit(bool(remaining_lengths))
    flagged = deduplicated.join(
        aggregate_for_join(deduplicated, "anchor", is_skewed.alias("is_crowded")),
        "anchor",
    )
    segment_texts = store(_with_segment_text(flagged, texts, window))

    schema = "anchor long, digest long, run_start int, run_end int"
    runs = map_groups(
        segment_texts.where(~col("is_crowded")),
        ["anchor"],
        partial(_find_repeated_spans, window=window),
        schema,
    )
    skewed_segments = segment_texts.where("is_crowded").select(
        struct(*_SEGMENT_KEY).alias("key"), "text", "copies"
    )
    if not skewed_segments.isEmpty():
        skewed_runs = _find_repeated_windows(
            skewed_segments, window, remaining_lengths, most_segments, store
        )
        runs = runs.union(_merge_ranges(skewed_runs).select("key.*", "start", "end"))
    absolute_bounds = (
        (col("start") + col(f"run_{side}")).alias(side) for side in ("start", "end")
    )
    return candidates.join(runs, _SEGMENT_KEY).select("key", *absolute_bounds)


def _split_segments(texts: DataFrame, window: int, anchor_length: int) -> DataFrame:
    def segment_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        segmenter = Segmenter(window, anchor_length)
        for batch in rebatch_by_bytes(batches):
            data, offsets = flatten_bytes(batch["text"])
            if segments := segmenter.cut(data, offsets):
                view, extents = memoryview(data), zip(
                    segments.starts.tolist(), (segments.n_windows + window - 1).tolist()
                )
                digests = np.fromiter(
                    (
                        xxhash.xxh3_64_intdigest(view[start : start + n])
                        for start, n in extents
                    ),
                    np.uint64,
                )
                yield {
                    "key": batch["key"].take(segments.owners),
                    "copies": batch["copies"].take(segments.owners),
                    "start": segments.starts - offsets[segments.owners],
                    "n_windows": segments.n_windows,
                    "anchor": segments.anchors,
                    "digest": digests.view(np.int64),
                    "recurs": segments.recurs,
                }

    passthrough_schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, copies long"
    )
    return map_batches(
        texts,
        segment_partition,
        f"{passthrough_schema}, start int, n_windows int, anchor long, digest long, recurs boolean",
    )


def _with_segment_text(segments: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Add each segment's ``text`` by slicing the text referenced by its ``source``."""

    def extract_segment_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches):
            data, offsets = flatten_bytes(batch["text"])
            segment_refs = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            starts, n_windows = columns_to_numpy(segment_refs, "start", "n_windows")
            extents = zip(
                starts + offsets[pc.list_parent_indices(batch["wanted"])],
                n_windows + window - 1,
            )
            segment_texts = [data[start : start + n].tobytes() for start, n in extents]
            yield {
                **dict(zip(segment_refs.schema.names, segment_refs.columns)),
                "text": segment_texts,
            }

    segment_ref = struct(
        *_SEGMENT_KEY, "copies", "is_crowded", "source.start", "source.n_windows"
    )
    refs_by_key = segments.groupBy("source.key").agg(
        collect_list(segment_ref).alias("wanted")
    )
    source_texts = (
        texts.select("key", "text").join(refs_by_key, "key").dropDuplicates(["key"])
    )
    return map_batches(
        source_texts,
        extract_segment_texts,
        "anchor long, digest long, copies long, is_crowded boolean, text binary",
    )


def _find_repeated_spans(
    batch: pa.RecordBatch, groups: np.ndarray, window: int
) -> Iterator[Columns]:
    """Yield each segment's runs of repeated windows. Small groups share a suffix array without affecting the result."""
    group_starts = groups[:-1]
    for start, end in pairwise(
        [
            *group_starts[
                changes(
                    flatten_bytes(batch["text"])[1][group_starts] // _BYTES_PER_ARRAY
                )
            ],
            len(batch),
        ]
    ):
        chunk = batch.slice(start, end - start)
        data, offsets = flatten_bytes(chunk["text"])
        lengths = np.diff(offsets)
        segment_indices, positions = explode_indices(lengths + 1)
        weights = chunk["copies"].to_numpy()[segment_indices] * (
            positions + window <= lengths[segment_indices]
        )
        is_repeated = (
            _weighted_window_counts(
                np.insert(data, offsets[1:], _SEPARATOR), weights, window
            )
            * (weights > 0)
            > 1
        )
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        key_columns = {
            name: chunk[name].take(segment_indices[run_starts]) for name in _SEGMENT_KEY
        }
        yield {
            **key_columns,
            "run_start": positions[run_starts],
            "run_end": positions[run_ends],
        }


def _weighted_window_counts(
    data: np.ndarray, weights: np.ndarray, window: int
) -> np.ndarray:
    """For each position, return the total weight of all positions that start with the same ``window`` bytes."""
    suffixes = suffix_array(data)
    group_starts = np.flatnonzero(lcp_array(data, suffixes) < window)
    totals = np.empty_like(weights)
    totals[suffixes] = np.repeat(
        np.add.reduceat(weights[suffixes], group_starts),
        np.diff(group_starts, append=len(data)),
    )
    return totals
