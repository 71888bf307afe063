"""DuckDB queries equivalent to the panel jobs."""

from __future__ import annotations

from watchtally.plans.capacity.sql import (
    CONTAINER_CPU,
    CONTAINER_MEMORY,
    active_containers,
    node_memory,
)
from watchtally.plans.sql_parts import (
    EVAL_TS,
    finite_samples_sql,
    of,
    tag,
    tags,
    format_labels,
    windows,
)


def _cpu_setting(kind: str) -> str:
    return f"""(
        SELECT t, cluster, namespace, sum(value) AS cpu_{kind}
        FROM {active_containers(kind)} WHERE resource = 'cpu' GROUP BY ALL)"""


PANEL_NAMESPACE_CPU_TABLE_SQL = f"""
    SELECT {EVAL_TS}, * EXCLUDE (t), cpu_usage / cpu_requests AS usage_of_requests,
           cpu_usage / cpu_limits AS usage_of_limits
    FROM (SELECT t, cluster, {tags("namespace")}, sum(value) AS pods FROM {of("kube_pod_owner")} GROUP BY ALL)
    FULL JOIN (SELECT t, cluster, namespace, sum(irate) AS cpu_usage FROM {CONTAINER_CPU} GROUP BY ALL)
        USING (t, cluster, namespace)
    FULL JOIN {_cpu_setting("requests")} USING (t, cluster, namespace)
    FULL JOIN {_cpu_setting("limits")} USING (t, cluster, namespace)"""

PANEL_DISK_TABLE_SQL = f"""
    SELECT *, size_bytes - available_bytes AS used_bytes, used_bytes / size_bytes AS used_ratio,
           (row_number() OVER (PARTITION BY cluster, instance ORDER BY mounted_on))::INT AS mount_rank
    FROM (
        SELECT cluster, {tags("instance")}, m['mountpoint'] AS mounted_on,
               last(value ORDER BY t, value) FILTER (metric = 'node_filesystem_size_bytes') AS size_bytes,
               last(value ORDER BY t, value) FILTER (metric = 'node_filesystem_avail_bytes') AS available_bytes
        FROM {windows("metric IN ('node_filesystem_size_bytes', 'node_filesystem_avail_bytes')")}
        WHERE m['job'] = 'node-exporter' AND m['fstype'] <> '' AND m['mountpoint'] <> '' GROUP BY ALL)"""

PANEL_LABELS_TO_FIELDS_SQL = f"""
    SELECT *, last_seen = max(last_seen) OVER (PARTITION BY cluster, job, instance) AS is_current
    FROM (
        SELECT cluster, {tags("job", "instance")}, {tag("git_version")} AS version,
               make_timestamp(min(us)) AS first_seen, make_timestamp(max(us)) AS last_seen
        FROM {finite_samples_sql("metric = 'kubernetes_build_info'")} GROUP BY ALL)"""

PANEL_SERIES_REDUCE_SQL = f"""
    SELECT cluster, {format_labels()} AS label_text, {tag("kubernetes_pod_name")} || ' - ' || {tag("topic")} AS legend,
           count(*) AS n_points, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
           arg_max(value, t) AS current_value
    FROM {of("pulsar_rate_in")} GROUP BY ALL"""

PANEL_GAP_FILL_SQL = f"""
    WITH lines AS (SELECT t, cluster, {tags("namespace")}, sum(value) AS value FROM {CONTAINER_MEMORY} GROUP BY ALL),
    grid AS (
        SELECT cluster, namespace, unnest(generate_series(min(t), max(t), 300)) AS t
        FROM lines GROUP BY cluster, namespace)
    SELECT {EVAL_TS}, cluster, namespace, value, coalesce(value, 0) AS zero_filled,
           last_value(value IGNORE NULLS) OVER (PARTITION BY cluster, namespace ORDER BY t) AS connected
    FROM grid LEFT JOIN lines USING (t, cluster, namespace)"""

PANEL_STACK_MIRROR_SQL = f"""
    SELECT *, sum(bits_per_second) OVER (PARTITION BY eval_ts, cluster, direction ORDER BY instance) AS stacked
    FROM (
        SELECT {EVAL_TS}, cluster, if(contains(metric, 'receive'), 'Receive', 'Transmit') AS direction,
               {tags("instance")},
               sum(if(contains(metric, 'receive'), increase, -increase)) * 8 / 300 AS bits_per_second
        FROM {windows("metric SIMILAR TO 'node_network_(receive|transmit)_bytes_total' AND m['job'] = 'node-exporter'")}
        WHERE {tag("device")} <> 'lo' GROUP BY ALL)
    WHERE bits_per_second <> 0"""

PANEL_RANKED_BANDWIDTH_SQL = f"""
    SELECT *, (row_number() OVER (PARTITION BY eval_ts, cluster ORDER BY bytes_per_second DESC, namespace))::INT
               AS bandwidth_rank
    FROM (
        SELECT {EVAL_TS}, cluster, {tags("namespace")}, sum(irate) AS bytes_per_second
        FROM {of("container_network_receive_bytes_total", "m['namespace'] <> ''")} WHERE n > 1 GROUP BY ALL)"""

PANEL_THRESHOLD_BAND_SQL = f"""
    SELECT {EVAL_TS}, cluster, instance, 100 * (total - available) / total AS used_percent,
           CASE WHEN used_percent < 70 THEN 'green' WHEN used_percent < 80 THEN 'orange'
                WHEN used_percent >= 80 THEN 'red' END AS band,
           coalesce(floor(used_percent)::BIGINT || '%', 'N/A') AS display
    FROM (
        SELECT t, cluster, {tags("instance")}, {node_memory("MemTotal")} AS total,
               {node_memory("MemAvailable")} AS available
        FROM {windows("starts_with(metric, 'node_memory_Mem')")} GROUP BY ALL)
    WHERE total > 0"""
