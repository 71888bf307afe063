"""Balanced sharding that co-locates linked documents, using balanced label propagation (Ugander and Backstrom, 2013)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    log2,
    max_by,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from watchtally.llm.common.tables import (
    Materializer,
    doc_id,
    scratch_tables,
    aggregate_for_join,
    text_bytes,
)
from watchtally.llm.common.totals import with_exclusive_prefix_sum
from watchtally.operators.joins import union_by_name
from watchtally.sinks.folders import materialize
from watchtally.sources.tables import create_config_lookup

# Move quotas are computed on the driver for each pair of shards, so the shard count is capped.
MAX_SHARDS = 256

# Proposed moves are approved in batches. Roughly this many batches are divided among the shard pairs.
_N_MOVE_BATCHES = 2**14
# A move's priority is log2 of its gain, capped at this value.
_MAX_PRIORITY = 3
# Documents larger than this fraction of a shard are assigned first, so that small ones can even out the imbalance.
_LARGE_NODE_FRACTION = 1 / 32
_MOVE_BATCH_KEYS = ["shard", "target", "urgency", "lot"]


def exact_duplicate_links(docs: DataFrame) -> DataFrame:
    """Link each duplicate to the lowest id with the same text, avoiding all-pairs links. Null text counts as empty."""
    digests = materialize(
        docs.select(doc_id(), unhex(sha2(text_bytes(), 256)).alias("digest"))
    )
    digest_groups = aggregate_for_join(
        digests, "digest", F.min("doc_id").alias("first"), count("*").alias("n")
    )
    return digests.join(digest_groups.where(col("n") > 1), "digest").select(
        "doc_id", "first"
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int,
    slack: float = 0.002,
    max_iterations: int = 8,
) -> DataFrame:
    """Assign rows to ``n_shards`` shards of nearly equal total ``size``, cutting few ``links`` (pairs of ids).

    Linked documents start evenly distributed. In each iteration they propose a move to the shard that holds most of
    their neighbours; ties prefer the current shard, then the lowest. The highest-gain moves are approved as long as
    no shard grows beyond ``1 + slack`` times the target size, so a group larger than a shard is split. Unlinked
    documents then fill the remaining capacity, keeping every shard within the slack plus one document of the target.

    Returns the columns of ``docs`` plus two more, which replace any of the same name: ``shard``, and ``slot``, which
    numbers each shard's rows from 0 in pseudo-random order. A null or negative size counts as 0. Rows with a null id
    are unlinked; linked rows that share an id move together. Duplicate links count once; self-links and links to null
    or unknown ids are ignored. Empty input produces empty output.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"n_shards must lie between 1 and {MAX_SHARDS}")
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    input_rows = docs.drop("shard", "slot").select(
        struct("*").alias("row"), doc_id(), size
    )
    with scratch_tables(docs.sparkSession) as store:
        rows = store(input_rows.withColumn("draw", xxhash64("doc_id", "size")))
        target_size = (rows.agg(F.sum("size")).first()[0] or 0) / n_shards
        edges = store(_symmetrize_edges(links))
        nodes = rows.groupBy("doc_id").agg(
            F.sum("size").alias("size"), F.min("draw").alias("draw")
        )
        nodes = store(nodes.join(edges.select("doc_id").distinct(), "doc_id"))
        initial = store(_assign_by_capacity(nodes, [1] * n_shards))
        assignments = _propagate_labels(
            initial, edges, n_shards, (1 + slack) * target_size, max_iterations, store
        )

        labelled = store(
            rows.join(assignments.select("doc_id", "shard"), "doc_id", "left")
        )
        parts = [labelled.where(col("shard").isNotNull())]
        unlinked = labelled.where(col("shard").isNull())
        is_large = col("size") > _LARGE_NODE_FRACTION * target_size
        for subset in (unlinked.where(is_large), unlinked.where(~is_large)):
            if not subset.isEmpty():
                parts.append(
                    store(
                        _assign_by_capacity(
                            subset,
                            [
                                max(target_size - load, 0)
                                for load in _compute_shard_loads(
                                    union_by_name(parts), n_shards
                                )
                            ],
                        )
                    )
                )
        rehashed = union_by_name(parts).withColumn("draw", xxhash64("draw"))
        with_slots = with_exclusive_prefix_sum(
            rehashed, "slot", lit(1), col("shard"), n_shards
        )
        return materialize(with_slots.select("row.*", "shard", "slot"))


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    edges = links.toDF("doc_id", "neighbour").select(
        doc_id(), col("neighbour").cast("long")
    )
    reverse_edge = struct(
        col("neighbour").alias("doc_id"), col("doc_id").alias("neighbour")
    )
    valid_edges = edges.where(col("doc_id") != col("neighbour"))
    return valid_edges.select(
        inline(array(struct("doc_id", "neighbour"), reverse_edge))
    ).distinct()


def _compute_shard_loads(rows: DataFrame, n_shards: int) -> list[int]:
    load_by_shard = dict(rows.groupBy("shard").sum("size").collect())
    return [load_by_shard.get(shard, 0) for shard in range(n_shards)]


def _assign_by_capacity(rows: DataFrame, capacities: Sequence[float]) -> DataFrame:
    """Assign each row a ``shard`` by splitting the cumulative size into ranges proportional to ``capacities``."""
    scale = (rows.agg(F.sum("size")).first()[0] or 0) / (sum(capacities) or 1)
    boundaries = lit(
        [cumulative * scale for cumulative in accumulate(capacities[:-1])]
    ).cast("array<double>")
    with_offsets = with_exclusive_prefix_sum(rows, "before", col("size"), lit(0), 1)
    shard = F.size(
        F.filter(
            boundaries, lambda boundary: boundary <= col("before") + col("size") / 2
        )
    )
    return with_offsets.withColumn("shard", shard).drop("before")


def _propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    n_shards: int,
    capacity: float,
    max_iterations: int,
    store: Materializer,
) -> DataFrame:
    """Run balanced label propagation and return the nodes with their final shard assignments."""
    loads = _compute_shard_loads(nodes, n_shards)
    nodes = nodes.withColumn("rests", lit(False))
    n_rejected = 0
    has_moved = True
    for iteration in range(max_iterations):
        batch_id = pmod(
            xxhash64("doc_id", lit(iteration)),
            lit(max(1, _N_MOVE_BATCHES // n_shards**2)),
        ).cast("int")
        priority = least(log2("gain").cast("int"), lit(_MAX_PRIORITY))
        proposals = store(
            _propose_moves(nodes, edges).withColumns(
                {"lot": batch_id, "urgency": priority}
            )
        )
        if not n_rejected and proposals.isEmpty():
            break
        proposals = store(_drop_conflicting_moves(proposals, edges))
        batches = (
            proposals.groupBy(*_MOVE_BATCH_KEYS)
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        approved, loads = _approve_moves(batches, loads, capacity)
        if not approved and not has_moved:
            break
        n_rejected = len(batches) - len(approved)
        has_moved = bool(approved)
        nodes = store(_apply_moves(nodes, proposals, approved))
    return nodes


def _propose_moves(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes that would have more neighbours in a ``target`` shard, with the increase as ``gain``."""
    neighbour_shards = nodes.select(
        col("doc_id").alias("neighbour"), col("shard").alias("target")
    )
    neighbour_counts = (
        edges.join(neighbour_shards, "neighbour")
        .groupBy("doc_id", "target")
        .agg(count("*").alias("n"))
    )
    n_local = F.sum(when(col("target") == col("shard"), col("n")).otherwise(0))
    best_target = max_by("target", struct("n", -col("target"))).alias("target")
    candidates = neighbour_counts.join(nodes.where(~col("rests")), "doc_id").groupBy(
        "doc_id", "size", "shard"
    )
    return candidates.agg(best_target, (F.max("n") - n_local).alias("gain")).where(
        col("gain") > 0
    )


def _drop_conflicting_moves(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop a move if a neighbour in its target shard has a higher-ranked move, so that the two do not swap shards."""
    rank = struct("gain", xxhash64("doc_id").alias("draw"))
    outgoing = proposals.select(
        col("doc_id").alias("neighbour"),
        col("shard").alias("target"),
        rank.alias("rank"),
    )
    conflicts = (
        edges.join(outgoing, "neighbour")
        .groupBy("doc_id", "target")
        .agg(F.max("rank").alias("rival"))
    )
    with_conflicts = proposals.join(conflicts, ["doc_id", "target"], "left")
    return with_conflicts.where(col("rival").isNull() | (col("rival") < rank)).drop(
        "rival"
    )


def _approve_moves(
    batches: Sequence[Row], loads: Sequence[int], capacity: float
) -> tuple[list[Row], list[int]]:
    """Return the approved move batches and the resulting shard loads.

    All batches are tentatively applied, which lets full shards exchange nodes. Shards over capacity then roll back
    their lowest-priority incoming batches.
    """
    new_loads = list(loads)
    incoming = [[] for _ in loads]
    for batch in sorted(
        batches, key=lambda batch: (-batch.urgency, batch.lot, batch.shard)
    ):
        new_loads[batch.shard] -= batch.size
        new_loads[batch.target] += batch.size
        incoming[batch.target].append(batch)
    while overloaded := [
        shard
        for shard, load in enumerate(new_loads)
        if load > capacity and incoming[shard]
    ]:
        for shard in overloaded:
            rejected = incoming[shard].pop()
            new_loads[shard] -= rejected.size
            new_loads[rejected.shard] += rejected.size
    return [batch for shard_batches in incoming for batch in shard_batches], new_loads


def _apply_moves(
    nodes: DataFrame, proposals: DataFrame, approved: Sequence[Row]
) -> DataFrame:
    """Apply the approved moves. A rejected node skips one iteration so that its neighbours can move to its shard."""
    schema = "shard int, target int, urgency int, lot int, is_granted boolean"
    approvals = create_config_lookup(
        nodes.sparkSession,
        (batch.asDict() | {"is_granted": True} for batch in approved),
        schema,
    )
    with_decisions = nodes.join(
        proposals.join(approvals, _MOVE_BATCH_KEYS, "left").select(
            "doc_id", "target", "is_granted"
        ),
        "doc_id",
        "left",
    )
    shard = when(col("is_granted"), col("target")).otherwise(col("shard"))
    is_rejected = col("target").isNotNull() & col("is_granted").isNull()
    return with_decisions.select(
        "doc_id", "size", shard.alias("shard"), is_rejected.alias("rests")
    )
