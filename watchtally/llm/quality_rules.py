"""Quality filtering without hand-tuned thresholds: reject outlier documents within each language and source."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    explode,
    lit,
    log1p,
    min_by,
    posexplode,
    sqrt,
    struct,
    when,
    xxhash64,
)

from watchtally.llm.common.batches import map_texts
from watchtally.llm.common.tables import (
    doc_id,
    with_join_hint,
    row_key,
    scratch_tables,
    sanitized_text,
)
from watchtally.llm.common.text_counts import COUNTS_SCHEMA, count_text, share
from watchtally.llm.robust import chi_square_quantile, fit_models, with_distance
from watchtally.sinks.folders import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_BYTES_PER_GROUP = 64


def evaluate_quality(
    docs: DataFrame,
    coverage: float = 0.9999,
    support: float = 0.75,
    min_docs: int = 40,
    max_steps: int = 12,
) -> DataFrame:
    """Compute text statistics and flag outliers by robust Mahalanobis distance within each ``lang`` and ``source``.

    ``base_failed`` flags texts with fewer than 50 words or with over half their words in repeated trigrams. Models are
    fitted to the remaining documents (see ``robust``), each using its most concentrated ``support`` fraction. ``kept``
    is true within the distance that would cover ``coverage`` of a normal distribution. A language and source with
    fewer than ``min_docs`` eligible documents falls back to the language model, then to the corpus model, and finally
    to the base rules alone. ``distance`` is null where no model was applied.

    Returns one row per input row, with ``doc_id``, the ``count_text`` columns, ``base_failed``, ``kept``, ``distance``
    and ``key`` (see ``row_key``). Only ``doc_id``, ``text``, ``lang`` and ``source`` are read. A null text has no
    words, and a null language or source is grouped like any other value. Null and duplicate ids pass through, and
    duplicate rows each count. Identical documents get identical results. Empty input produces empty output.
    """
    if not (0.5 <= support < 1 and 0 < coverage < 1):
        raise ValueError("support must lie in [0.5, 1) and coverage in (0, 1)")
    features, floors = zip(*_quality_features())
    # Scopes in fallback order, narrowest first: language and source, language, whole corpus.
    scopes = array(
        _scope_key("lang", "source"), _scope_key("lang"), _scope_key()
    ).alias("scopes")
    keyed_docs = docs.select(
        doc_id(), _join_key().alias("key"), scopes, sanitized_text()
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")

    with scratch_tables(docs.sparkSession) as store:
        derived_columns = {
            "base_failed": (col("n_words") < MIN_WORDS) | is_repetitive,
            "point": array(*features),
        }
        doc_stats = store(
            map_texts(keyed_docs, count_text, COUNTS_SCHEMA).withColumns(
                derived_columns
            )
        )
        eligible_docs = doc_stats.where(~col("base_failed"))
        group_scopes = store(
            _narrowest_scopes(store(eligible_docs.groupBy("scopes").count()), min_docs)
        )
        n_bytes = group_scopes.count() * _BYTES_PER_GROUP
        points = eligible_docs.select(explode("scopes").alias("scope"), "point")
        points = store(
            points.join(
                with_join_hint(group_scopes.select("scope").distinct(), n_bytes),
                "scope",
            )
        )
        models = fit_models(points, floors, support, max_steps, store)

        scoped = doc_stats.withColumn("group", col("scopes")[0]).join(
            with_join_hint(group_scopes, n_bytes), "group", "left"
        )
        scored = with_distance(scoped.join(models, "scope", "left"), len(floors))
        distance = when(~col("base_failed"), col("distance"))
        is_kept = coalesce(
            distance <= math.sqrt(chi_square_quantile(coverage, len(floors))),
            ~col("base_failed"),
        )
        columns = doc_stats.drop("key", "scopes", "point").columns
        return materialize(
            scored.select(
                *columns, is_kept.alias("kept"), distance.alias("distance"), "key"
            )
        )


def drop_outliers(docs: DataFrame, **options: float) -> DataFrame:
    """Drop the rows rejected by ``evaluate_quality`` with the given ``options``, preserving all columns."""
    rejected_keys = (
        evaluate_quality(docs, **options).where(~col("kept")).select("key").distinct()
    )
    keyed_docs = docs.select(struct("*").alias("row"), _join_key().alias("key"))
    return keyed_docs.join(rejected_keys, "key", "left_anti").select("row.*")


def _quality_features() -> list[tuple[Column, float]]:
    """Return features transformed to be roughly normal, each with a standard deviation floor safe for any corpus."""

    def arcsine_transform(numerator: str, denominator: str) -> Column:
        return asin(sqrt(share(numerator, denominator)))

    return [
        (log1p(share("word_chars", "n_words")), 0.10),
        (log1p(share("n_words", "n_lines")), 0.60),
        (arcsine_transform("n_symbols", "word_chars"), 0.04),
        (arcsine_transform("n_capital_words", "n_words"), 0.08),
        (arcsine_transform("n_letterless_words", "n_words"), 0.08),
        (arcsine_transform("n_clause_ends", "n_words"), 0.08),
        (arcsine_transform("n_repeat_words", "n_words"), 0.15),
        (arcsine_transform("n_dup_lines", "n_lines"), 0.20),
    ]


def _scope_key(*column_names: str) -> Column:
    parts = (
        part
        for name in column_names
        for part in (col(name).isNull(), col(name).cast("string"))
    )
    return xxhash64(lit(len(column_names)), *parts)


def _join_key() -> Column:
    return row_key(_scope_key("lang", "source"))


def _narrowest_scopes(group_counts: DataFrame, min_docs: int) -> DataFrame:
    """Return the narrowest ``scope`` with at least ``min_docs`` documents for each (language, source) ``group``."""
    candidates = group_counts.select(
        col("scopes")[0].alias("group"),
        posexplode("scopes").alias("width", "scope"),
        "count",
    )
    eligible_scopes = (
        candidates.groupBy("scope")
        .agg(F.sum("count").alias("n"))
        .where(col("n") >= min_docs)
    )
    return (
        candidates.join(eligible_scopes, "scope")
        .groupBy("group")
        .agg(min_by("scope", "width").alias("scope"))
    )
