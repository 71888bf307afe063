"""Near-duplicate text detection: MinHash LSH candidates, verified with odd sketches and confirmed on full shingle sets.

Enumerating a bucket's pairs is quadratic in its size, but grouping needs only enough links to connect each component:

1. Texts with identical shingle sets are deduplicated.
2. Each text is compared with the most frequent leader of its buckets. This connects nearly all of any duplicate group.
3. Buckets that still span several components are searched exhaustively, so no link between components is lost. Members
   with too many unique shingles to reach the threshold are pruned first, the largest component is not compared with
   itself, and the rest are compared in bounded tiles that emit one link per pair of components.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    size,
    struct,
    when,
)

from watchtally.llm.common.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    flatten_lists,
)
from watchtally.llm.common.batches import (
    Columns,
    map_groups,
    map_texts,
    columns_to_numpy,
)
from watchtally.llm.common.components import connected_components, map_to_roots
from watchtally.llm.common.tables import (
    doc_id,
    row_key,
    scratch_tables,
    aggregate_for_join,
    sanitized_text,
)
from watchtally.llm.common.tiles import tile_sides, assign_tiles
from watchtally.llm.sketches import (
    SIGNATURE_SCHEMA,
    JaccardSimilarity,
    estimate_similarities,
    sketch_matrix,
)
from watchtally.sinks.folders import materialize

# When sizing tiles, this many shingles count as one additional document.
_SHINGLES_PER_LOAD_UNIT = 1024


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    tile_docs: int = 256,
) -> DataFrame:
    """Link texts whose shingle sets have a Jaccard index of at least ``similarity``, and assign component ids.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words is a single
    shingle. Pairs below the threshold are never linked, and about 1 in 100,000 pairs right at it is missed.
    ``tile_docs`` bounds each side of a tile and does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id), ``kept``
    (whether that is the row's own id) and ``key`` (see ``row_key``). Only ``doc_id`` and ``text`` are read. Null texts
    and texts without words are never linked. Neither are rows with a null id, which are kept and have no component.
    Rows with duplicate ids are each grouped by their own text, and groups with the same smallest id are merged. Empty
    input gives empty output.
    """
    rule = JaccardSimilarity(shingle_words, Fraction(str(similarity)))
    with scratch_tables(docs.sparkSession) as store:
        signatures = store(
            map_texts(
                docs.select(doc_id(), row_key().alias("key"), sanitized_text()),
                rule.sign,
                SIGNATURE_SCHEMA,
            )
        )
        can_link = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        signature_aggs = (
            first(name).alias(name) for name in ("n_shingles", "buckets", "sketch")
        )
        deduped = store(
            signatures.where(can_link)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"), *signature_aggs)
        )

        members = store(_candidate_buckets(deduped))
        shingle_sets = store(
            _build_shingle_sets(
                docs, deduped.join(members.select("doc_id").distinct(), "doc_id"), rule
            )
        )
        links = _confirmed_links(
            store(_leader_candidates(members)), shingle_sets, rule, tile_docs
        )
        components = connected_components(links, store)

        groups = signatures.join(
            deduped.select("digest", col("doc_id").alias("group")), "digest", "left"
        )
        groups = groups.withColumn(
            "group", when(can_link, col("group")).otherwise(col("doc_id"))
        )
        groups = map_to_roots(groups, "group", components)
        unresolved = store(_multi_component_buckets(members, components))
        if not unresolved.isEmpty():
            shingle_sets = store(
                shingle_sets.join(unresolved.select("doc_id").distinct(), "doc_id")
            )
            candidates = store(
                _sketch_verified_candidates(
                    store(_prune_by_overlap_bound(unresolved, shingle_sets, rule)),
                    shingle_sets,
                    rule,
                    tile_docs,
                )
            )
            links = _confirmed_links(candidates, shingle_sets, rule, tile_docs)
            groups = map_to_roots(groups, "group", connected_components(links, store))
        is_kept = col("doc_id").eqNullSafe(col("group")).alias("kept")
        return materialize(
            groups.select(
                "doc_id",
                "n_shingles",
                col("group").alias("component_id"),
                is_kept,
                "key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicate_groups`` keeps, with all their columns.

    Rows with the same id and text are deduplicated. If several kept texts that contain words share an id, only one is
    returned.
    """
    kept_docs = near_duplicate_groups(docs, shingle_words, similarity).where("kept")
    unlinkable_key = when(col("doc_id").isNull() | (col("n_shingles") == 0), col("key"))
    kept_keys = kept_docs.groupBy("doc_id", unlinkable_key).agg(
        F.min("key").alias("key")
    )
    keyed_docs = docs.select(struct("*").alias("row"), row_key().alias("key"))
    return (
        keyed_docs.join(kept_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return the members of every LSH bucket with more than one document, along with the bucket's ``size``."""
    members = signatures.select(
        explode("buckets").alias("bucket"), "doc_id", "n_shingles"
    )
    return members.join(
        aggregate_for_join(members, "bucket", count("*").alias("size")).where(
            col("size") > 1
        ),
        "bucket",
    )


def _leader_candidates(members: DataFrame) -> DataFrame:
    """Assign each text its most frequent bucket leader other than itself as ``host``. Leaders also host themselves.

    A bucket's leader is the member with the largest total bucket size, as that text is the closest to the content its
    near-duplicates share.
    """
    scored_members = members.withColumn(
        "company", F.sum("size").over(Window.partitionBy("doc_id"))
    )
    leaders = aggregate_for_join(
        scored_members,
        "bucket",
        min_by("doc_id", struct(-col("company"), "doc_id")).alias("leader"),
    )
    leader_counts = (
        members.join(leaders, "bucket")
        .groupBy("doc_id", "n_shingles", "leader")
        .agg(count("*").alias("n"))
    )
    top_leader = min_by("leader", struct(-col("n"), "leader")).alias("host")
    assignments = leader_counts.groupBy(
        "doc_id", "n_shingles", col("leader") == col("doc_id")
    ).agg(top_leader)
    return assignments.select(
        "host", "doc_id", "n_shingles", col("doc_id").alias("component")
    )


def _build_shingle_sets(
    docs: DataFrame, candidates: DataFrame, rule: JaccardSimilarity
) -> DataFrame:
    def compute_shingles(texts: pa.Array) -> Columns:
        hashes, offsets = rule.shingles(texts)
        return {"shingles": to_list_array(hashes.view(np.int64), offsets)}

    texts = (
        docs.select(doc_id(), "text")
        .join(candidates.select("doc_id", "sketch"), "doc_id")
        .distinct()
    )
    return map_texts(
        texts.withColumn("text", sanitized_text()),
        compute_shingles,
        "shingles array<long>",
    )


def _multi_component_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components.

    Each row includes its bucket's ``largest`` component and minimum shingle count (``fewest``).
    """
    with_components = map_to_roots(
        members.withColumn("component", col("doc_id")).drop("size"),
        "component",
        components,
    )
    component_stats = with_components.groupBy("bucket", "component").agg(
        count("*").alias("n"), F.min("n_shingles").alias("fewest")
    )
    bucket_stats = aggregate_for_join(
        component_stats,
        "bucket",
        min_by("component", struct(-col("n"), "component")).alias("largest"),
        F.min("fewest").alias("fewest"),
        count("*").alias("n"),
    )
    return with_components.join(bucket_stats.where(col("n") > 1).drop("n"), "bucket")


def _prune_by_overlap_bound(
    members: DataFrame, shingle_sets: DataFrame, rule: JaccardSimilarity
) -> DataFrame:
    """Drop members that would miss the threshold even if a single text contained all their shared shingles.

    This empties the large buckets caused by boilerplate and templates, at a cost linear in their size.
    """
    by_shingle = shingle_sets.select(
        "doc_id", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n")
    ).where(col("n") == 1)
    count_deltas = shingle_sets.select("doc_id", size("shingles").alias("n")).union(
        unique_shingles.select("doc_id", lit(-1))
    )
    with_shared_counts = members.join(
        count_deltas.groupBy("doc_id").agg(F.sum("n").alias("n_shared")), "doc_id"
    )
    min_union_size = col("n_shingles") + greatest(
        col("fewest") - col("n_shared"), lit(0)
    )
    return with_shared_counts.where(
        rule.is_reached(col("n_shared"), min_union_size)
    ).drop("fewest", "n_shared")


def _sketch_verified_candidates(
    members: DataFrame, shingle_sets: DataFrame, rule: JaccardSimilarity, tile_docs: int
) -> DataFrame:
    """Return both texts of every cross-component pair that passes the sketch check, once per ``host`` component."""
    is_outside = col("component") != col("largest")
    tiles = assign_tiles(
        members, "bucket", "doc_id", lit(True), is_outside, lit(1 / tile_docs)
    )
    with_sketches = tiles.join(shingle_sets.select("doc_id", "sketch"), "doc_id")
    schema = "host long, doc_id long, n_shingles long, component long"
    return map_groups(
        with_sketches,
        ["bucket", "tile"],
        partial(_verify_with_sketches, rule=rule),
        schema,
    ).distinct()


def _confirmed_links(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    rule: JaccardSimilarity,
    tile_docs: int,
) -> DataFrame:
    """Link each ``host`` component to its candidate components that contain a near-duplicate of one of its texts."""
    is_host = col("component") == col("host")
    load = (1 + col("n_shingles") / _SHINGLES_PER_LOAD_UNIT) / tile_docs
    tiles = assign_tiles(
        candidates, "host", "doc_id", is_host, ~is_host, least(load, lit(1))
    ).join(shingle_sets, "doc_id")
    return map_groups(
        tiles,
        ["host", "tile"],
        partial(_confirm_with_shingles, rule=rule),
        "host long, component long",
    )


def _verify_with_sketches(
    batch: pa.RecordBatch, tiles: np.ndarray, rule: JaccardSimilarity
) -> Iterator[Columns]:
    sketches = sketch_matrix(batch["sketch"])
    min_estimate = rule.least_estimate
    components, largest = columns_to_numpy(batch, "component", "largest")
    candidates: set[tuple[int, int]] = set()
    has_match = np.zeros(len(batch), bool)
    for left, right in tile_sides(batch, tiles):
        hosts, host_sketches = components[left], sketches[left]
        is_largest = hosts == largest[left]
        for probe_row in right.tolist():
            is_similar = (
                estimate_similarities(sketches[probe_row], host_sketches)
                >= min_estimate
            )
            is_similar &= is_largest | (hosts < components[probe_row])
            has_match[left] |= is_similar
            candidates.update(
                (host, probe_row) for host in set(hosts[is_similar].tolist())
            )
    candidates.update(
        zip(components[has_match].tolist(), np.flatnonzero(has_match).tolist())
    )
    if candidates:
        hosts, rows = np.array(list(candidates)).T
        yield {
            "host": hosts,
            **{
                name: batch[name].take(rows)
                for name in ("doc_id", "n_shingles", "component")
            },
        }


def _confirm_with_shingles(
    batch: pa.RecordBatch, tiles: np.ndarray, rule: JaccardSimilarity
) -> Iterator[Columns]:
    sketches = sketch_matrix(batch["sketch"])
    min_estimate = rule.least_estimate
    shingles, offsets = flatten_lists(batch["shingles"])
    shingle_sets = np.split(shingles.view(np.uint64), offsets[1:-1])
    sizes = np.diff(offsets)

    def matches_any(row: int, other_rows: np.ndarray) -> bool:
        other_shingles = np.concatenate([shingle_sets[other] for other in other_rows])
        is_shared = (
            shingle_sets[row].take(
                np.searchsorted(shingle_sets[row], other_shingles), mode="clip"
            )
            == other_shingles
        )
        n_shared = segment_sums(is_shared, lengths_to_offsets(sizes[other_rows]))
        return rule.is_reached(
            n_shared, sizes[row] + sizes[other_rows] - n_shared
        ).any()

    links: set[tuple[int, int]] = set()
    link_by_row = list(zip(batch["host"].to_pylist(), batch["component"].to_pylist()))
    for left, right in tile_sides(batch, tiles):
        host_sketches = sketches[left]
        for probe_row in (
            row for row in right.tolist() if link_by_row[row] not in links
        ):
            estimates = estimate_similarities(sketches[probe_row], host_sketches)
            verified = left[
                np.argsort(-estimates)[: np.count_nonzero(estimates >= min_estimate)]
            ]
            if any(
                len(host_rows) and matches_any(probe_row, host_rows)
                for host_rows in (verified[:1], verified[1:])
            ):
                links.add(link_by_row[probe_row])
    yield {
        "host": [host for host, _ in links],
        "component": [component for _, component in links],
    }
