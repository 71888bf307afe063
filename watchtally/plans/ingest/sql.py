"""DuckDB queries equivalent to the ingestion jobs."""

from __future__ import annotations

from watchtally.plans.sql_parts import parse_json_map, tag, format_labels

_SAMPLES_JSON_SCHEMA = '[{"metric": "VARCHAR", "labels": "MAP(VARCHAR, VARCHAR)", "reading": "VARCHAR", "ts": "VARCHAR"}]'
_EXPLODED_SAMPLES = f"""(
    SELECT scrape_id, sample_number::INT AS sample_number, cluster, scraped_at, address,
           e.metric, e.labels AS m, e.reading, e.ts AS own_ts
    FROM (
        SELECT *, unnest(list) AS e, generate_subscripts(list, 1) AS sample_number
        FROM (
            SELECT *, try(from_json(samples, '{_SAMPLES_JSON_SCHEMA}')) AS list,
                   coalesce({parse_json_map("target_labels")}['__address__'], '') AS address
            FROM (SELECT DISTINCT * FROM scrape_results))))"""

RELABEL_DROP_SAMPLES_SQL = f"""
    SELECT scrape_id, sample_number, metric, reading FROM (SELECT *, coalesce(metric, '') AS name FROM {_EXPLODED_SAMPLES})
    WHERE NOT (
        name SIMILAR TO
           'container_cpu_(cfs_throttled_seconds_total|load_average_10s|system_seconds_total|user_seconds_total)'
        OR name SIMILAR TO 'container_fs_(io_current|io_time_seconds_total|io_time_weighted_seconds_total|'
           'reads_merged_total|sector_reads_total|sector_writes_total|writes_merged_total)'
        OR name SIMILAR TO 'container_memory_(mapped_file|swap)'
        OR name SIMILAR TO 'container_(file_descriptors|tasks_state|threads_max)'
        OR name SIMILAR TO 'container_spec.*'
        OR ({tag("id")} || ';' || {tag("pod")}) SIMILAR TO '.+;'
        OR name = 'apiserver_request_duration_seconds_bucket' AND {tag("le")}
           SIMILAR TO '0.15|0.2|0.3|0.35|0.4|0.45|0.6|0.7|0.8|0.9|1.25|1.5|1.75|2|3|3.5|4|4.5|6|7|8|9|15|25|40|50')"""

RELABEL_TARGETS_SQL = f"""
    WITH discovered AS (
        SELECT scrape_id, {parse_json_map("target_labels")} AS m, {tag("__meta_kubernetes_pod_name")} <> '' AS is_pod
        FROM (SELECT DISTINCT scrape_id, target_labels FROM scrape_results)),
    copied AS (
        SELECT scrape_id, is_pod, map_concat(m, map_from_entries(list_transform(
            list_filter(map_entries(m), lambda e: is_pod AND e.key SIMILAR TO '__meta_kubernetes_pod_label_.+'),
            lambda e: {{key: substr(e.key, 29), value: coalesce(e.value, '')}}))) AS m
        FROM discovered),
    named AS (
        SELECT scrape_id, if(is_pod, map_concat(m, MAP {{
            'kubernetes_namespace': {tag("__meta_kubernetes_namespace")},
            'job': {tag("__meta_kubernetes_pod_label_component")},
            'kubernetes_pod_name': {tag("__meta_kubernetes_pod_name")}}}), m) AS m
        FROM copied),
    final AS (
        SELECT scrape_id, unnest(map_entries(map_concat(
            m, MAP {{'instance': coalesce(nullif(m['instance'], ''), m['__address__'])}}))) AS e
        FROM named)
    SELECT scrape_id, e.key AS label_name, e.value AS label_value FROM final
    WHERE e.value <> '' AND NOT starts_with(e.key, '__')"""

_READINGS = rf"""(
    SELECT *, make_timestamp(epoch_us(coalesce(try_cast(own_ts AS TIMESTAMPTZ), scraped_at))) AS ts,
           CASE WHEN reading SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]Inf'
                THEN try_cast(reading AS DOUBLE) END AS value,
           coalesce(value IS NOT NULL AND metric SIMILAR TO '[a-zA-Z_:][a-zA-Z0-9_:]*', false) AS valid
    FROM {_EXPLODED_SAMPLES})"""
_PRECEDING_ROWS_WINDOW = "ORDER BY scraped_at, scrape_id, sample_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

SAMPLE_STORE_LOAD_SQL = f"""
    SELECT scrape_id, sample_number, metric, ts, value,
           CASE WHEN NOT valid THEN 'invalid' WHEN newest IS NULL OR ts > newest THEN 'stored'
                WHEN ts = newest THEN 'duplicate' ELSE 'out_of_order' END AS verdict
    FROM (
        SELECT *, max(ts) OVER (PARTITION BY valid, cluster, address, metric, {format_labels()} {_PRECEDING_ROWS_WINDOW}) AS newest
        FROM {_READINGS})"""

_INGESTED = f"""
    WITH targets AS (
        SELECT scrape_id, list(label_name) AS names, list({{key: label_name, value: label_value}}) AS given
        FROM ({RELABEL_TARGETS_SQL}) GROUP BY ALL),
    labelled AS (
        SELECT *, list_concat(given, list_transform(map_entries(m), lambda e: {{
            key: if(list_contains(names, regexp_replace(e.key, '^(exported_)+', '')), 'exported_', '') || e.key,
            value: e.value}})) AS pairs
        FROM {_READINGS}
        SEMI JOIN ({RELABEL_DROP_SAMPLES_SQL}) USING (scrape_id, sample_number)
        LEFT JOIN targets USING (scrape_id)
        WHERE valid)
    SELECT cluster, metric, label_text, ts, value
    FROM (SELECT *, {format_labels(entries="pairs")} AS label_text FROM labelled)
    QUALIFY coalesce(ts > max(ts) OVER (PARTITION BY cluster, metric, label_text {_PRECEDING_ROWS_WINDOW}), true)"""

SAMPLE_RETENTION_SQL = """
    SELECT metric, ts::DATE AS sample_day, count(*) FILTER (kept) AS n_kept, count(*) FILTER (NOT kept) AS n_expired,
           min(ts) FILTER (kept) AS oldest_kept
    FROM (
        SELECT *, ts >= max(ts) OVER () - INTERVAL 10 DAYS AS kept
        FROM (SELECT DISTINCT cluster, metric, labels, make_timestamp(epoch_us(ts)) AS ts FROM metric_samples))
    GROUP BY ALL"""

SCRAPE_INGEST_SQL = _INGESTED.replace(
    "FROM scrape_results", "FROM (FROM scrape_results UNION ALL FROM relay_scrapes)"
)
