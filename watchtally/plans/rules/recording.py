"""Recording rules: aggregations whose results are stored as new series."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from watchtally.functions.json_text import parse_json_array, parse_json_object
from watchtally.functions.labels import (
    SERIES_KEY,
    label_text,
    extend_labels,
    with_label_text,
)
from watchtally.functions.selectors import MATCHER_TYPE, Matcher, Selector
from watchtally.operators.instants import INSTANT_KEYS
from watchtally.operators.joins import union_by_name
from watchtally.operators.terms import Grouping, Term, evaluate_terms
from watchtally.plans.rules.levels import in_levels, visible_at_once
from watchtally.sinks.folders import resolve_output_dir
from watchtally.sinks.samples import RecordedSeries
from watchtally.sinks.tables import append_to_table, restate
from watchtally.sources.samples import with_small_tasks, read_samples
from watchtally.sources.tables import (
    TableSource,
    create_config_df,
    create_config_lookup,
    collect_config_rows,
    read_table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RecordRule:
    rule_id: int
    record_name: str
    term: Term
    add_labels: Mapping[str, str]

    @property
    def sources(self) -> list[str]:
        return [self.term.selector.metric]


def read_record_rules(spark: SparkSession, data: TableSource) -> list[RecordRule]:
    parsed_cols = {
        "matchers": parse_json_array(col("matchers"), MATCHER_TYPE),
        "by_labels": parse_json_array(col("by_labels"), "string"),
        "add_labels": parse_json_object("add_labels"),
    }
    rules = []
    for row in collect_config_rows(
        read_table(spark, data, "record_rules").withColumns(parsed_cols)
    ):
        selector = Selector(
            row.source_metric, tuple(Matcher(*matcher) for matcher in row.matchers)
        )
        term = Term(
            selector,
            row.range_fn,
            row.range_seconds,
            Grouping(row.agg, tuple(row.by_labels)),
        )
        rules.append(RecordRule(row.rule_id, row.record_name, term, row.add_labels))
    return rules


def evaluate_rules(samples: DataFrame, rules: Sequence[RecordRule]) -> DataFrame:
    """Return one row per rule, instant, cluster and ``group_text``, with group and rule labels merged in ``labels``."""
    rows = ({**vars(rule), "term": index} for index, rule in enumerate(rules))
    schema = (
        "term int, rule_id bigint, record_name string, add_labels map<string,string>"
    )
    return (
        evaluate_terms(samples, {index: rule.term for index, rule in enumerate(rules)})
        .join(create_config_lookup(samples.sparkSession, rows, schema), "term")
        .withColumns(
            {
                "group_text": label_text(parse_json_object("labels")),
                "labels": extend_labels(col("add_labels")),
            }
        )
        .select(
            "rule_id", "record_name", *INSTANT_KEYS, "group_text", "labels", "value"
        )
    )


@with_small_tasks(read_samples)
def rule_record_run(
    spark: SparkSession, data: TableSource, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the recording rules that read raw metrics and write their results to the ``recorded`` store."""
    levels, _ = in_levels(read_record_rules(spark, data))
    return _run_levels(
        read_samples(spark, data), levels[:1], resolve_output_dir(spark, out_dir)
    )


@with_small_tasks(read_samples)
def rule_chain_run(
    spark: SparkSession, data: TableSource, out_dir: str | None = None
) -> DataFrame:
    """Evaluate all recording rules in dependency order and write their results to the ``recorded`` store.

    Rules in or downstream of a dependency cycle are skipped, logged and written to the ``blocked_rules`` table.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    levels, blocked = in_levels(read_record_rules(spark, data))
    if blocked:
        log.warning(
            "rules on or behind a cycle: %s", sorted(rule.rule_id for rule in blocked)
        )
        rows = (
            {
                "rule_id": rule.rule_id,
                "record_name": rule.record_name,
                "reads": rule.sources,
            }
            for rule in blocked
        )
        report = create_config_df(
            spark, rows, "rule_id bigint, record_name string, reads array<string>"
        )
        append_to_table(f"{out_dir}/blocked_rules", report)
    return _run_levels(read_samples(spark, data), levels, out_dir).drop("group_text")


def _run_levels(
    raw_samples: DataFrame, levels: Sequence[Sequence[RecordRule]], out_dir: str
) -> DataFrame:
    """Evaluate each dependency level, materializing its per-rule results under ``rule_results`` for later levels."""
    level_results: list[DataFrame] = []
    for level, rules in enumerate(levels or [[]], 1):
        samples = (
            visible_at_once(_results_to_samples(union_by_name(level_results)))
            if level_results
            else raw_samples
        )
        level_results.append(
            restate(
                f"{out_dir}/rule_results/level_{level}", evaluate_rules(samples, rules)
            )
        )
    record_names = {rule.record_name for rules in levels for rule in rules}
    RecordedSeries(raw_samples.sparkSession, f"{out_dir}/recorded").record(
        _results_to_samples(union_by_name(level_results)), record_names, raw_samples
    )
    return with_label_text(union_by_name(level_results))


def _results_to_samples(results: DataFrame) -> DataFrame:
    """Convert rule results to samples, keeping the maximum value per series and timestamp."""
    renamed = results.withColumnsRenamed({"record_name": "metric", "eval_ts": "ts"})
    return renamed.groupBy(*SERIES_KEY, "ts").agg(F.max("value").alias("value"))
