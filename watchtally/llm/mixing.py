"""Mix sources to target weights by Poisson replication. Everything here runs in the JVM."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    element_at,
    exp,
    explode,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from watchtally.llm.common.tables import doc_id, with_join_hint, text_bytes
from watchtally.llm.common.totals import with_exclusive_prefix_sum
from watchtally.sinks.folders import materialize
from watchtally.sources.tables import create_config_lookup

# Higher rates are split into several draws, whose sum is also Poisson. This keeps exp(-rate) far from underflow.
_MAX_RATE_PER_DRAW = 16
# At that rate, the probability of a higher count is below the resolution of a 53-bit uniform variate.
_MAX_COUNT_PER_DRAW = 64
_BYTES_PER_SOURCE = 8 * _MAX_COUNT_PER_DRAW + 64


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the text size ``n_bytes``, target ``weight`` and document repetition ``rate`` of each ``source``.

    The target size is ``epochs`` times the bytes of ``docs``, allocated by weight. By default, a source is weighted by
    its bytes to the power ``1 / temperature``. If ``weights`` is given, unlisted sources get weight 0 and entries for
    absent sources are ignored. Null is treated as a regular source. Each document counts as its text size plus 1 byte.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "temperature must be positive, and epochs and weights finite and not negative"
        )
    source_sizes = docs.groupBy(_source_column()).agg(
        F.sum(octet_length(text_bytes()) + 1).alias("n_bytes")
    )
    if weights is None:
        weighted = source_sizes.withColumn("weight", F.pow("n_bytes", 1 / temperature))
    else:
        weight_rows = (
            {"name": name, "weight": weight} for name, weight in weights.items()
        )
        weight_lookup = create_config_lookup(
            docs.sparkSession, weight_rows, "name string, weight double"
        )
        weighted = (
            source_sizes.join(
                weight_lookup, col("source").eqNullSafe(col("name")), "left"
            )
            .drop("name")
            .fillna(0, "weight")
        )
    weighted = materialize(weighted)
    total_bytes, total_weight = weighted.agg(F.sum("n_bytes"), F.sum("weight")).first()
    weight = col("weight") / (total_weight or 1.0)
    return weighted.withColumns(
        {
            "weight": weight,
            "rate": weight * (epochs * (total_bytes or 0)) / col("n_bytes"),
        }
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each document a Poisson number of times, with its source's ``rate`` as the mean, and shuffle globally.

    Counts use inverse-CDF sampling on a hash of the seed, id and text, so they are deterministic across runs and
    partitionings. A count may be 0, and is always 0 for a source missing from ``rates`` (see ``repetition_rates``).

    Returns the columns of ``docs`` plus two more, which replace any of the same name: ``copy`` is the zero-based index
    among a row's copies, and ``position`` is the zero-based index in the shuffled output. Null ids, texts and sources
    are treated like any other value. Rows with the same id, text and source get the same count, and their relative
    order is unspecified. Empty input gives empty output.
    """
    copies = _sample_copies(docs.drop("copy", "position"), rates, seed)
    return with_exclusive_prefix_sum(copies, "position", lit(1), lit(0), 1).select(
        "row.*", "copy", "position"
    )


def shuffled_mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return the rows of ``mix_sources`` sorted by position, with only the columns of ``docs``."""
    return _sample_copies(docs, rates, seed).orderBy("draw").select("row.*")


def _sample_copies(docs: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    """Return every sampled ``copy`` of each ``row``, with the hash ``draw`` as its sort key for shuffling."""
    rate_per_draw = col("rate") / col("n_draws")
    cdf_lookup = rates.where(col("rate") > 0).withColumn(
        "n_draws", ceil(col("rate") / _MAX_RATE_PER_DRAW)
    )
    cdf_lookup = cdf_lookup.select(
        col("source").alias("name"), "n_draws", _poisson_cdf(rate_per_draw).alias("cdf")
    )
    lookup_bytes = (
        rates.agg(
            F.sum(coalesce(octet_length("source"), lit(0)) + _BYTES_PER_SOURCE)
        ).first()[0]
        or 0
    )

    def sample_count(draw: Column) -> Column:
        uniform = shiftrightunsigned(xxhash64("ticket", draw, lit("count")), 11) / 2**53
        return size(F.filter("cdf", lambda cumulative_prob: cumulative_prob <= uniform))

    row_seed = xxhash64(lit(seed), doc_id(), text_bytes()).alias("ticket")
    keyed_docs = docs.drop("copy", "position").select(
        struct("*").alias("row"), _source_column(), row_seed
    )
    with_cdf = keyed_docs.join(
        with_join_hint(cdf_lookup, lookup_bytes), col("source").eqNullSafe(col("name"))
    )
    count = aggregate(
        sequence(lit(1), "n_draws"),
        lit(0),
        lambda total, draw: total + sample_count(draw),
    )
    with_counts = with_cdf.select("row", "ticket", count.alias("count"))
    copy_indices = when(col("count") > 0, sequence(lit(0), col("count") - 1))
    copies = with_counts.select("row", "ticket", explode(copy_indices).alias("copy"))
    return copies.select("row", "copy", xxhash64("ticket", "copy").alias("draw"))


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _poisson_cdf(rate: Column) -> Column:
    """Return the Poisson CDF as an array of P(X <= k) for k from 0 to ``_MAX_COUNT_PER_DRAW``."""

    def add_term(acc: Column, count: Column) -> Column:
        term = acc.term * rate / count
        return struct(
            term.alias("term"),
            array_append(acc.cdf, element_at(acc.cdf, -1) + term).alias("cdf"),
        )

    initial = struct(exp(-rate).alias("term"), array(exp(-rate)).alias("cdf"))
    return aggregate(sequence(lit(1), lit(_MAX_COUNT_PER_DRAW)), initial, add_term).cdf
