"""Equivalent DuckDB queries for the series jobs."""

from __future__ import annotations

from watchtally.plans.capacity.sql import CONTAINER_MEMORY, POD_MEMORY
from watchtally.plans.sql_parts import (
    EVAL_TS,
    parse_json_map,
    finite_samples_sql,
    of,
    tag,
    tags,
    format_labels,
    windows,
)

_SERIES = f"(SELECT *, {parse_json_map('labels')} AS m FROM (SELECT DISTINCT cluster, metric, labels FROM metric_samples))"
_MEMORY = "container_memory_working_set_bytes"

SELECT_BY_MATCHERS_SQL = f"""
    SELECT cluster, {format_labels()} AS label_text, make_timestamp(epoch_us(ts)) AS ts, value
    FROM (SELECT DISTINCT * FROM metric_samples) JOIN {_SERIES} USING (cluster, metric, labels)
    WHERE metric = 'apiserver_request_slo_duration_seconds_bucket' AND m['job'] = 'apiserver' AND m['le'] = '1'
      AND m['instance'] <> '' AND m['verb'] SIMILAR TO 'LIST|GET' AND {tag("scope")} SIMILAR TO 'resource|'
      AND {tag("subresource")} NOT SIMILAR TO 'proxy|attach|log|exec|portforward'"""

SERIES_LATEST_SQL = f"""
    SELECT cluster, metric, {format_labels()} AS label_text, make_timestamp(us) AS last_ts, value,
           us >= (SELECT (epoch_us(max(ts)) // 60000000 + 1 - 5) * 60000000 FROM metric_samples) AS live
    FROM {finite_samples_sql("true")} QUALIFY us = max(us) OVER (PARTITION BY cluster, metric, labels)"""

SERIES_GRID_BY_VARIABLES_SQL = f"""
    SELECT {EVAL_TS}, cluster, {format_labels()} AS label_text, value
    FROM {of(_MEMORY, "m['namespace'] IN ('shop', 'ledger', 'search')", step=60)}"""

LABEL_VALUES_SQL = f"""
    SELECT metric, e.key AS label_name, e.value AS label_value,
           row_number() OVER (PARTITION BY metric, e.key ORDER BY e.value) AS value_rank, count(*) AS n_series
    FROM (SELECT metric, unnest(map_entries(m)) AS e FROM {_SERIES})
    WHERE e.value <> '' GROUP BY metric, e.key, e.value"""

LABEL_VALUES_CAPTURE_SQL = f"""
    WITH names AS (
        SELECT metric || '{{' || array_to_string(list_transform(
                   list_sort(map_entries(map_concat(m, MAP {{'cluster': cluster}}))),
                   lambda e: e.key || '="' || e.value || '"'), ',') || '}}' AS name
        FROM {_SERIES} WHERE m['job'] = 'broker'),
    patterns(variable_name, pattern) AS (
        VALUES ('cluster', '.*[^_]cluster="([^"]+)".*'), ('tenant', '.*topic="persistent://([^/"]+)/.*'))
    SELECT *, row_number() OVER (PARTITION BY variable_name ORDER BY captured) AS value_rank
    FROM (
        SELECT DISTINCT variable_name, regexp_extract(name, pattern, 1) AS captured
        FROM names JOIN patterns ON regexp_full_match(name, pattern))"""

MATCH_CONFLICTS_SQL = f"""
    SELECT metric, cluster, namespace, object_name, count(*) AS n_instants, min(eval_ts) AS first_ts,
           max(eval_ts) AS last_ts, max(n_series) AS max_series
    FROM (
        SELECT {EVAL_TS}, metric, cluster, {tags("namespace")},
               coalesce(m[split_part(metric, '_', 2)], '') AS object_name, count(*) AS n_series
        FROM {windows("metric IN ('kube_pod_info', 'kube_replicaset_owner', 'kube_persistentvolumeclaim_info')")}
        GROUP BY ALL)
    WHERE n_series > 1 GROUP BY ALL"""

COUNTER_RATES_SQL = f"""
    SELECT {EVAL_TS}, cluster, metric, {format_labels()} AS label_text, increase, increase / 300 AS rate, irate,
           resets AS n_resets
    FROM {windows("ends_with(metric, '_total')")} WHERE n > 1"""

GAUGE_OVER_TIME_SQL = f"""
    SELECT {EVAL_TS}, cluster, {format_labels()} AS label_text, n AS n_samples, mean AS avg_value, lowest AS min_value,
           highest AS max_value, value AS latest_value
    FROM {of(_MEMORY, window=600)}"""

MEMORY_STATS_BY_NAMESPACE_SQL = f"""
    SELECT {EVAL_TS}, cluster, {tags("namespace")}, count(*) AS n_series, sum(value) AS sum_bytes,
           avg(value) AS avg_bytes, min(value) AS min_bytes, max(value) AS max_bytes, var_pop(value) AS variance,
           median(value) AS median_bytes
    FROM {CONTAINER_MEMORY} GROUP BY ALL"""

TOP_PODS_BY_MEMORY_SQL = f"""
    SELECT {EVAL_TS}, cluster, namespace,
           (row_number() OVER (PARTITION BY t, cluster, namespace ORDER BY memory_bytes DESC, pod))::INT AS pod_rank,
           pod, memory_bytes
    FROM {POD_MEMORY} QUALIFY pod_rank <= 3"""
