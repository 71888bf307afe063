"""Corpus table readers, shared column expressions, join helpers and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from watchtally.session import apply_tuning_defaults
from watchtally.sinks.folders import escape_glob, materialized

# Writes a DataFrame to shared storage and reads it back.
Materializer = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_BYTES = 16 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang, source, n_chars) or ``embeddings`` (vec_id, embedding, label)."""
    return apply_tuning_defaults(spark).read.parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 replaced with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def text_bytes() -> Column:
    """Return the raw bytes of ``text``, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def row_key(*extra_cols: Column) -> Column:
    """Build a document join key whose content hash distinguishes rows with a null or duplicate ``doc_id``."""
    return struct(doc_id(), xxhash64(text_bytes(), *extra_cols).alias("content"))


def aggregate_for_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute ``df.groupBy(key).agg(...)`` for a result that will be joined back to ``df``.

    AQE only splits a skewed join if both sides come directly from a shuffle. Emitting the key as an aggregate forces
    Spark to reshuffle the result, where it would otherwise run the join in the aggregation stage.
    """
    return (
        df.groupBy(col(key).alias("grouped"))
        .agg(F.min(key).alias(key), *aggregates)
        .drop("grouped")
    )


def with_join_hint(df: DataFrame, max_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``max_bytes``, an upper bound on the size of ``df``, is small, else sort-merge."""
    return df.hint("broadcast" if max_bytes <= MAX_BROADCAST_BYTES else "merge")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``Materializer`` whose tables survive executor loss and are deleted when the context exits."""
    apply_tuning_defaults(spark)
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(materialized(df))
