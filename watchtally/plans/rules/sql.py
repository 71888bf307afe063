"""Equivalent DuckDB queries for the rule jobs."""

from __future__ import annotations

from watchtally.plans.sql_parts import (
    EVAL_TS,
    parse_json_map,
    finite_samples_sql,
    window_eval_times,
    run_start,
    format_labels,
    windows,
)

_MATCHER_PREDICATE = """len(list_filter(
    from_json(matchers, '[{"label": "VARCHAR", "op": "VARCHAR", "pattern": "VARCHAR"}]'),
    lambda test: starts_with(test.op, '!') = if(
        ends_with(test.op, '~'),
        regexp_full_match(coalesce(m[test.label], ''), test.pattern),
        coalesce(m[test.label], '') = test.pattern))) = 0"""

_OUTPUT_LABELS = (
    f"map_entries(map_concat(map_from_entries(kept), {parse_json_map('add_labels')}))"
)

RULE_RECORD_RUN_SQL = f"""
    WITH taken AS (
        SELECT rule_id, cluster, labels, us, value, {window_eval_times("range_seconds", 300)} AS t
        FROM {finite_samples_sql("true")} JOIN record_rules ON metric = source_metric
        WHERE source_metric NOT IN (SELECT record_name FROM record_rules) AND {_MATCHER_PREDICATE}),
    reduced AS (
        SELECT rule_id, t, cluster, labels, arg_max(value, us) AS latest, avg(value) AS mean, min(value) AS lowest,
               max(value) AS highest, sum(if(value < before, value, value - before)) AS increase
        FROM (SELECT *, lag(value) OVER (PARTITION BY rule_id, t, cluster, labels ORDER BY us) AS before FROM taken)
        GROUP BY ALL),
    readings AS (
        SELECT rule_id, record_name, agg, add_labels, t, cluster,
               list_filter(
                   map_entries({parse_json_map("labels")}),
                   lambda e: e.value <> '' AND list_contains(from_json(by_labels, '["VARCHAR"]'), e.key)) AS kept,
               CASE range_fn WHEN 'last' THEN latest WHEN 'avg' THEN mean WHEN 'min' THEN lowest WHEN 'max' THEN highest
                    WHEN 'increase' THEN increase WHEN 'rate' THEN increase / range_seconds END AS reading
        FROM reduced JOIN record_rules USING (rule_id))
    SELECT rule_id, record_name, {EVAL_TS}, cluster, {format_labels(entries="kept")} AS group_text,
           {format_labels(entries=_OUTPUT_LABELS)} AS label_text,
           CASE agg WHEN 'sum' THEN sum(reading) WHEN 'avg' THEN avg(reading) WHEN 'min' THEN min(reading)
                WHEN 'max' THEN max(reading) WHEN 'count' THEN count(reading) END AS value
    FROM readings WHERE reading IS NOT NULL GROUP BY rule_id, record_name, agg, add_labels, t, cluster, kept"""

BREACHES = f"""(
    SELECT *, min(t) OVER (PARTITION BY rule_id, cluster, labels, run) AS since
    FROM (
        SELECT *, {run_start("rule_id, cluster, labels", 60)} AS run
        FROM {windows("metric IN (SELECT metric FROM alert_rules)", step=60)} JOIN alert_rules USING (metric)
        WHERE {_MATCHER_PREDICATE} AND CASE comparison
            WHEN '>' THEN value > threshold WHEN '>=' THEN value >= threshold WHEN '<' THEN value < threshold
            WHEN '<=' THEN value <= threshold WHEN '==' THEN value = threshold
            WHEN '!=' THEN value <> threshold END))"""

_PLACEHOLDER = r"\{\{ \$labels\.(\w+) \}\}"

ALERT_THRESHOLD_RUN_SQL = f"""
    SELECT rule_id, {EVAL_TS}, cluster, {format_labels()} AS label_text, alertname, severity, value,
           make_timestamp(since * 1000000) AS active_at,
           if(t - since >= for_seconds, 'firing', 'pending') AS alertstate,
           array_to_string(list_transform(
               regexp_split_to_array(summary_template, '{_PLACEHOLDER}'),
               lambda part, place: concat(part, m[regexp_extract_all(summary_template, '{_PLACEHOLDER}', 1)[place]])
           ), '') AS summary
    FROM {BREACHES}"""
