"""Parse, relabel and validate raw scrapes, and load them into the sample store."""

from __future__ import annotations

import math
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    map_filter,
    map_keys,
    posexplode,
    regexp_replace,
    timestamp_micros,
    transform_keys,
    unix_micros,
    when,
)

from watchtally.functions.json_text import parse_json_array, parse_json_object
from watchtally.functions.labels import (
    LABEL_MAP,
    SERIES_KEY,
    label,
    label_json,
    create_label_map,
    merge_labels,
    with_label_map,
    with_label_text,
)
from watchtally.functions.numbers import parse_decimal
from watchtally.functions.patterns import full_match
from watchtally.functions.times import HOUR, utc_period_start
from watchtally.operators.joins import union_by_name
from watchtally.operators.ordering import with_earlier_max
from watchtally.operators.relabel import RelabelRule, parse_relabel_rules, relabel
from watchtally.sinks.folders import materialize, resolve_output_dir
from watchtally.sinks.samples import SampleStore
from watchtally.sinks.tables import Table
from watchtally.sources.samples import STORE_DIR
from watchtally.sources.tables import TableSource, has_table, read_table

POD_TARGET_RULES = str(Path(__file__).with_name("pod_target_rules.json"))
SAMPLE_DROP_RULES = str(Path(__file__).with_name("sample_drop_rules.json"))

_DEFAULT_INSTANCE = RelabelRule(source_labels=["__address__"], target_label="instance")
_SAMPLE_TYPE = (
    "struct<metric:string,labels:map<string,string>,reading:string,ts:string>"
)
_SPECIAL_FLOAT_VALUES = {"NaN": math.nan, "+Inf": math.inf, "-Inf": -math.inf}
_EXPORTED_PREFIX = "exported_"
_SAMPLE_ID_COLUMNS = ("scrape_id", "sample_number")


def explode_samples(scrapes: DataFrame) -> DataFrame:
    """Explode each scrape's ``samples`` array into one row per sample, keeping the other columns."""
    scrape_columns = scrapes.drop("samples").columns
    elements = posexplode(parse_json_array(col("samples"), _SAMPLE_TYPE)).alias(
        "position", "sample"
    )
    return scrapes.select(*scrape_columns, elements).select(
        *scrape_columns,
        (col("position") + 1).alias("sample_number"),
        "sample.metric",
        "sample.reading",
        col("sample.ts").alias("own_ts"),
        coalesce("sample.labels", create_label_map()).alias(LABEL_MAP),
    )


def with_target(scrapes: DataFrame, rules: Sequence[RelabelRule]) -> DataFrame:
    """Relabel the discovered ``target_labels`` into a ``target`` column of labels to store with each sample.

    The rules are applied in order to pod targets only. For all targets, ``instance`` then defaults to the
    address, and labels with an empty value or a double-underscore prefix are dropped.
    """
    # Targets are scraped repeatedly, so apply the rules once per distinct label set.
    targets = with_label_map(
        scrapes.select(col("target_labels").alias("labels")).distinct()
    )
    targets = relabel(
        targets, rules, only_where=label("__meta_kubernetes_pod_name") != ""
    )
    targets = relabel(targets, [_DEFAULT_INSTANCE], only_where=label("instance") == "")
    public_labels = map_filter(
        LABEL_MAP, lambda name, value: ~name.startswith("__") & (value != "")
    )
    return scrapes.join(
        targets.select(
            col("labels").alias("target_labels"), public_labels.alias("target")
        ),
        "target_labels",
    )


def relabel_targets(
    spark: SparkSession, data: TableSource, rules_file: str = POD_TARGET_RULES
) -> DataFrame:
    """Apply the rules in ``rules_file`` to the discovered target labels, returning one row per scrape and label."""
    scrapes = with_target(
        _distinct_scrapes(spark, data, "target_labels"), _read_rules(rules_file)
    )
    return scrapes.select(
        "scrape_id", explode("target").alias("label_name", "label_value")
    )


def relabel_drop_samples(
    spark: SparkSession, data: TableSource, rules_file: str = SAMPLE_DROP_RULES
) -> DataFrame:
    """Return the scraped samples that remain after applying the drop rules in ``rules_file``."""
    samples = explode_samples(_distinct_scrapes(spark, data, "samples"))
    return relabel(samples, _read_rules(rules_file)).select(
        *_SAMPLE_ID_COLUMNS, "metric", "reading"
    )


def to_store_schema(raw_samples: DataFrame) -> DataFrame:
    """Convert the output of ``explode_samples`` to the store schema. Requires a ``target`` column."""
    return raw_samples.select(
        *_SAMPLE_ID_COLUMNS,
        "cluster",
        "metric",
        label_json(_merge_target_labels(col(LABEL_MAP), col("target"))).alias("labels"),
        coalesce(col("own_ts").try_cast("timestamp"), "scraped_at").alias("ts"),
        _parse_value(col("reading")).alias("value"),
        col("scraped_at").alias("received_at"),
    )


def validate_samples(
    samples: DataFrame, stored_samples: DataFrame | None = None
) -> DataFrame:
    """Add a ``verdict`` column to the output of ``to_store_schema``, taking any ``stored_samples`` into account.

    A sample with a missing or malformed metric name or value is ``invalid``. Valid samples are checked per series
    in arrival order: the verdict is ``stored`` if the timestamp is after the latest one seen so far,
    ``duplicate`` if it is equal, and ``out_of_order`` if it is earlier.
    """
    is_valid = (
        full_match(col("metric"), "[a-zA-Z_:][a-zA-Z0-9_:]*") & col("value").isNotNull()
    )
    keyed = samples.withColumns(
        {"name": coalesce("metric", lit("")), "valid_ts": when(is_valid, col("ts"))}
    )
    series_key = ["cluster", "name", "labels"]
    arrival_order = ["received_at", *_SAMPLE_ID_COLUMNS]
    ordered = with_earlier_max(
        keyed,
        "newest",
        "valid_ts",
        series_key,
        arrival_order,
        utc_period_start("received_at", HOUR),
    )
    if stored_samples is not None:
        latest_stored = stored_samples.groupBy(*SERIES_KEY).agg(
            F.max("ts").alias("stored_ts")
        )
        ordered = ordered.join(latest_stored, list(SERIES_KEY), "left").withColumn(
            "newest", greatest("newest", "stored_ts")
        )
    ts, latest_ts = col("valid_ts"), col("newest")
    verdict = (
        when(ts.isNull(), "invalid")
        .when(ts < latest_ts, "out_of_order")
        .when(ts == latest_ts, "duplicate")
    )
    return ordered.select(
        *samples.columns, verdict.otherwise("stored").alias("verdict")
    )


def sample_store_load(
    spark: SparkSession, data: TableSource, out_dir: str | None = None
) -> DataFrame:
    """Validate scraped samples and load them into the ``samples`` store, partitioned by metric and day.

    Rejected samples go to the ``refused_samples`` table. Each series resumes from its latest stored sample. The load
    is idempotent: reloading the same scrapes adds no rows and returns their original verdicts.
    """
    scrapes = _distinct_scrapes(
        spark, data, "cluster", "scraped_at", "target_labels", "samples"
    )
    labelled = scrapes.withColumn(
        "target",
        create_label_map(
            instance=label("__address__", parse_json_object("target_labels"))
        ),
    )
    validated = _validate_and_load(
        explode_samples(labelled), resolve_output_dir(spark, out_dir)
    )
    return validated.select(*_SAMPLE_ID_COLUMNS, "metric", "ts", "value", "verdict")


def scrape_ingest(
    spark: SparkSession,
    data: TableSource,
    out_dir: str | None = None,
    target_rules_file: str = POD_TARGET_RULES,
    sample_rules_file: str = SAMPLE_DROP_RULES,
) -> DataFrame:
    """Ingest scrapes into the ``samples`` store: relabel targets, apply drop rules, validate and load.

    Also reads the ``relay_scrapes`` table if it exists; a ``scrape_id`` must not appear in both input tables.
    Returns the accepted samples with their target labels merged in.
    """
    relay_tables = ["relay_scrapes"] if has_table(spark, data, "relay_scrapes") else []
    scrapes = union_by_name(
        read_table(spark, data, name) for name in ["scrape_results", *relay_tables]
    ).distinct()
    raw_samples = explode_samples(with_target(scrapes, _read_rules(target_rules_file)))
    validated = _validate_and_load(
        relabel(raw_samples, _read_rules(sample_rules_file)),
        resolve_output_dir(spark, out_dir),
    )
    return with_label_text(
        validated.where(col("verdict") == "stored").select(*SERIES_KEY, "ts", "value")
    )


def _distinct_scrapes(
    spark: SparkSession, data: TableSource, *columns: str
) -> DataFrame:
    return (
        read_table(spark, data, "scrape_results")
        .select("scrape_id", *columns)
        .distinct()
    )


def _validate_and_load(raw_samples: DataFrame, out_dir: str) -> DataFrame:
    samples = to_store_schema(raw_samples)
    spark = raw_samples.sparkSession
    is_accepted = col("verdict") == "stored"
    store = SampleStore(spark, f"{out_dir}/{STORE_DIR}")
    reject_table = Table(
        spark,
        f"{out_dir}/refused_samples",
        samples.withColumn("verdict", lit("")).schema.toNullable(),
    )
    has_history = bool(reject_table.loads())
    validated = materialize(
        _validate_incremental(samples, store, reject_table)
        if has_history
        else validate_samples(samples)
    )
    # Write rejects first: a retry after a failure only reproduces unrecorded verdicts if the store is unchanged.
    reject_table.append_missing(validated.where(~is_accepted), _SAMPLE_ID_COLUMNS)
    store.add(validated.where(is_accepted))
    return validated


def _validate_incremental(
    samples: DataFrame, store: SampleStore, reject_table: Table
) -> DataFrame:
    """Validate new samples and reuse earlier verdicts. History older than the batch is irrelevant and is not read."""
    start = timestamp_micros(
        lit(samples.agg(F.min(unix_micros("ts"))).first()[0]).cast("long")
    )
    stored_samples = store.scan(start=start)
    history = union_by_name(
        [
            stored_samples.withColumn("verdict", lit("stored")),
            reject_table.read().where(col("ts") >= start),
        ]
    )
    joined = samples.join(
        history.select(*_SAMPLE_ID_COLUMNS, "verdict"), list(_SAMPLE_ID_COLUMNS), "left"
    )
    new_samples = joined.where(col("verdict").isNull()).drop("verdict")
    return union_by_name(
        [
            validate_samples(new_samples, stored_samples),
            joined.where(col("verdict").isNotNull()),
        ]
    )


def _merge_target_labels(sample_labels: Column, target_labels: Column) -> Column:
    """Merge sample and target labels, prefixing conflicting sample labels with ``exported_`` to keep series distinct."""

    def prefix_on_conflict(name: Column, _: Column) -> Column:
        base_name = when(
            name.startswith(_EXPORTED_PREFIX),
            regexp_replace(name, rf"\A(?:{_EXPORTED_PREFIX})++", ""),
        ).otherwise(name)
        return when(
            array_contains(map_keys(target_labels), base_name),
            concat(lit(_EXPORTED_PREFIX), name),
        ).otherwise(name)

    return merge_labels(
        transform_keys(sample_labels, prefix_on_conflict), target_labels
    )


def _parse_value(raw_value: Column) -> Column:
    special_values = (
        when(raw_value == name, value) for name, value in _SPECIAL_FLOAT_VALUES.items()
    )
    return coalesce(parse_decimal(raw_value), *special_values)


def _read_rules(rules_file: str) -> list[RelabelRule]:
    return parse_relabel_rules(Path(rules_file).read_text(encoding="utf-8"))
