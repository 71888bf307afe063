"""DuckDB queries equivalent to the capacity jobs."""

from __future__ import annotations

from watchtally.plans.sql_parts import (
    EVAL_TS,
    parse_json_map,
    firing,
    of,
    tag,
    tags,
    format_labels,
    windows,
)

CONTAINER_MEMORY = of("container_memory_working_set_bytes", "m['image'] <> ''")
POD_MEMORY = f"""(
    SELECT t, cluster, {tags("namespace", "pod")}, sum(value) AS memory_bytes FROM {CONTAINER_MEMORY} GROUP BY ALL)"""
CONTAINER_CPU = f"""(
    SELECT t, cluster, {tags("job", "namespace", "pod", "container")}, irate
    FROM {of("container_cpu_usage_seconds_total", "m['image'] <> ''")} WHERE n > 1)"""


def active_containers(kind: str) -> str:
    """Build a subquery for the resource requests or limits of each container in a pending or running pod."""
    return f"""(
        FROM (
            SELECT t, cluster, {tags("namespace", "pod", "container", "resource")}, max(value) AS value
            FROM {of(f"kube_pod_container_resource_{kind}", "m['resource'] IN ('cpu', 'memory')")} GROUP BY ALL)
        SEMI JOIN (
            SELECT t, cluster, {tags("namespace", "pod")}
            FROM {of("kube_pod_status_phase", "m['phase'] IN ('Pending', 'Running')")} WHERE value = 1
        ) USING (t, cluster, namespace, pod))"""


ACTIVE_REQUESTS_SQL = f"""
    SELECT {EVAL_TS}, cluster, namespace, resource, sum(value) AS requested, count(DISTINCT pod) AS n_pods
    FROM {active_containers("requests")} GROUP BY ALL"""

CLUSTER_OVERCOMMIT_SQL = f"""
    SELECT {EVAL_TS}, cluster, resource, requested, surviving, requested - surviving AS excess,
           {firing("cluster, resource", 600)} AS firing
    FROM (SELECT t, cluster, resource, sum(value) AS requested FROM {active_containers("requests")} GROUP BY ALL)
    JOIN (
        SELECT t, cluster, {tags("resource")}, sum(value) - max(value) AS surviving
        FROM {of("kube_node_status_allocatable")} GROUP BY ALL
    ) USING (t, cluster, resource)
    WHERE surviving > 0 AND requested > surviving"""

CONTAINER_CPU_BY_NODE_SQL = f"""
    SELECT {EVAL_TS}, cluster, namespace, pod, container, node, sum(irate) AS cores
    FROM {CONTAINER_CPU} JOIN (
        SELECT t, cluster, {tags("namespace", "pod")}, first(m['node'] ORDER BY value DESC, m['node']) AS node
        FROM {of("kube_pod_info", "m['node'] <> ''")} GROUP BY ALL
    ) USING (t, cluster, namespace, pod)
    WHERE job = 'kubelet' GROUP BY ALL"""

_OWNERS = f"""(
    WITH links AS (
        SELECT t, cluster, {tags("namespace", "pod", "owner_kind", "owner_name")} FROM {of("kube_pod_owner")})
    SELECT t, cluster, namespace, pod, owner_name AS workload, lower(owner_kind) AS workload_type
    FROM links WHERE owner_kind IN ('DaemonSet', 'StatefulSet', 'Job')
    UNION
    SELECT t, cluster, namespace, pod, workload, 'deployment'
    FROM links JOIN (
        SELECT t, cluster, {tags("namespace")}, {tag("replicaset")} AS owner_name,
               first({tag("owner_name")} ORDER BY value DESC, {tag("owner_name")}) AS workload
        FROM {of("kube_replicaset_owner")} GROUP BY ALL
    ) USING (t, cluster, namespace, owner_name)
    WHERE owner_kind = 'ReplicaSet')"""

POD_WORKLOAD_OWNER_SQL = f"SELECT {EVAL_TS}, * EXCLUDE (t) FROM {_OWNERS}"

WORKLOAD_CPU_USAGE_SQL = f"""
    SELECT {EVAL_TS}, cluster, namespace, workload, workload_type, sum(irate) AS cores, count(DISTINCT pod) AS n_pods
    FROM {CONTAINER_CPU} JOIN {_OWNERS} USING (t, cluster, namespace, pod) GROUP BY ALL"""

WORKLOAD_NETWORK_STATUS_SQL = f"""
    WITH resampled AS (
        SELECT cluster, metric, labels, (epoch_us(ts) // 300000000 + 1) * 300 AS s,
               first(value ORDER BY ts DESC, value DESC) AS value
        FROM (FROM metric_samples UNION ALL BY NAME FROM exporter_samples)
        WHERE isfinite(value)
          AND metric SIMILAR TO 'container_network_(receive|transmit)_(bytes|packets|packets_dropped)_total'
        GROUP BY ALL),
    rates AS (
        SELECT t, cluster, metric, {parse_json_map("labels")} AS m,
               if(v[1] < v[2], v[1], v[1] - v[2]) / (times[1] - times[2]) AS rate
        FROM (
            SELECT t, cluster, metric, labels, list(value ORDER BY s DESC) AS v, list(s ORDER BY s DESC) AS times
            FROM (SELECT *, unnest(generate_series(s + 300, s + 14400, 300)) AS t FROM resampled)
            GROUP BY ALL HAVING count(*) > 1))
    SELECT {EVAL_TS}, cluster, namespace, workload, workload_type, split_part(metric, '_', 3) AS direction,
           regexp_extract(metric, '(bytes|packets.*)_total', 1) AS kind,
           sum(rate) AS per_second, avg(rate) AS mean_per_second
    FROM (SELECT *, {tags("namespace", "pod")} FROM rates) JOIN {_OWNERS} USING (t, cluster, namespace, pod)
    GROUP BY ALL"""

QUOTA_BANDS_SQL = f"""
    SELECT {EVAL_TS}, cluster, label_text, used / hard AS ratio,
           CASE WHEN ratio < 1 THEN 'almost_full' WHEN ratio = 1 THEN 'fully_used' ELSE 'exceeded' END AS band,
           if(band = 'exceeded', 'warning', 'info') AS severity, {firing("cluster, label_text, band", 900)} AS firing
    FROM (
        SELECT t, cluster, {format_labels("instance", "job", "type")} AS label_text,
               max(value) FILTER (m['type'] = 'used') AS used, max(value) FILTER (m['type'] = 'hard') AS hard
        FROM {of("kube_resourcequota")} GROUP BY ALL)
    WHERE hard > 0 AND used / hard > 0.9"""

USAGE_AGAINST_QUOTA_SQL = f"""
    SELECT {EVAL_TS}, cluster, namespace, pod, memory_bytes, if(n_quotas = 1, quota, 'NaN'::DOUBLE) AS quota_bytes,
           memory_bytes / quota_bytes AS quota_share
    FROM {POD_MEMORY} LEFT JOIN (
        SELECT t, cluster, {tags("namespace")}, count(*) AS n_quotas, min(value) AS quota
        FROM {of("kube_resourcequota", "m['type'] = 'hard' AND m['resource'] = 'requests.memory'")} GROUP BY ALL
    ) USING (t, cluster, namespace)"""

NODE_CPU_UTILISATION_SQL = f"""
    WITH cpus AS (
        SELECT t, cluster, {tags("instance", "cpu")}, sum(increase) / 300 AS unused
        FROM {of("node_cpu_seconds_total", "m['job'] = 'node-exporter' AND m['mode'] IN ('idle', 'iowait', 'steal')")}
        WHERE n > 1 GROUP BY ALL)
    SELECT {EVAL_TS}, * EXCLUDE (t), utilisation * n_cpus / sum(n_cpus) OVER (PARTITION BY t, cluster) AS cluster_share
    FROM (SELECT t, cluster, instance, count(*) AS n_cpus, 1 - avg(unused) AS utilisation FROM cpus GROUP BY ALL)"""


def node_memory(kind: str) -> str:
    return f"max(value) FILTER (metric = 'node_memory_{kind}_bytes')"


NODE_MEMORY_UTILISATION_SQL = f"""
    SELECT {EVAL_TS}, cluster, instance, coalesce(reported, added) AS available_bytes,
           reported IS NULL AS used_fallback, 1 - available_bytes / total AS utilisation
    FROM (
        SELECT t, cluster, {tags("instance")}, {node_memory("MemTotal")} AS total,
               {node_memory("MemAvailable")} AS reported,
               {" + ".join(map(node_memory, ("Buffers", "Cached", "MemFree", "Slab")))} AS added
        FROM {windows("starts_with(metric, 'node_memory_') AND m['job'] = 'node-exporter'")} GROUP BY ALL)
    WHERE total IS NOT NULL AND available_bytes IS NOT NULL"""

_CLAIM_KEYS = "t, cluster, namespace, persistentvolumeclaim"


def _per_claim(alias: str, metric: str, condition: str = "true") -> str:
    return f"""(
        SELECT t, cluster, {tags("namespace", "persistentvolumeclaim")}, max(value) AS {alias}
        FROM {of(metric, condition)} GROUP BY ALL) USING ({_CLAIM_KEYS})"""


VOLUME_USAGE_BY_CLASS_SQL = f"""
    SELECT DISTINCT {EVAL_TS}, cluster, namespace, persistentvolumeclaim, storageclass, provisioner,
           used / capacity AS used_ratio, if(used_ratio > 0.85, 'critical', 'warning') AS severity
    FROM (
        SELECT t, cluster, {tags("namespace", "persistentvolumeclaim", "storageclass")}
        FROM {of("kube_persistentvolumeclaim_info")})
    JOIN (
        SELECT t, cluster, {tags("storageclass", "provisioner")} FROM {of("kube_storageclass_info")}
    ) USING (t, cluster, storageclass)
    JOIN {_per_claim("used", "kubelet_volume_stats_used_bytes")}
    JOIN {_per_claim("capacity", "kubelet_volume_stats_capacity_bytes")}
    WHERE capacity > 0 AND used_ratio > 0.75
      AND (contains(provisioner, 'rbd.csi.') OR contains(provisioner, 'cephfs.csi.'))"""

VOLUME_FILL_FORECAST_SQL = f"""
    WITH volumes AS (
        SELECT t, cluster, label_text, value / capacity AS free_ratio, forecast_bytes
        FROM (
            SELECT t, cluster, labels, {tags("namespace", "persistentvolumeclaim")}, {format_labels()} AS label_text, value
            FROM {of("kubelet_volume_stats_available_bytes")})
        JOIN (
            SELECT t, cluster, labels, level + slope * 4 * 86400 AS forecast_bytes
            FROM {of("kubelet_volume_stats_available_bytes", window=6 * 3600)}
        ) USING (t, cluster, labels)
        JOIN {_per_claim("used", "kubelet_volume_stats_used_bytes")}
        JOIN {_per_claim("capacity", "kubelet_volume_stats_capacity_bytes")}
        LEFT JOIN {_per_claim("fixed", "kube_persistentvolumeclaim_access_mode", "m['access_mode'] = 'ReadOnlyMany'")}
        LEFT JOIN {_per_claim("quiet", "kube_persistentvolumeclaim_labels", "m['label_excluded_from_alerts'] = 'true'")}
        WHERE used > 0 AND capacity > 0 AND fixed IS DISTINCT FROM 1 AND quiet IS DISTINCT FROM 1)
    SELECT {EVAL_TS}, cluster, label_text, 'critical' AS severity, free_ratio, forecast_bytes,
           {firing("cluster, label_text", 300)} AS firing
    FROM volumes WHERE free_ratio < 0.03
    UNION ALL
    SELECT {EVAL_TS}, cluster, label_text, 'warning', free_ratio, forecast_bytes, {firing("cluster, label_text", 3600)}
    FROM volumes WHERE free_ratio < 0.15 AND forecast_bytes < 0"""

FILESYSTEM_FULL_FORECAST_SQL = f"""
    SELECT {EVAL_TS}, cluster, {format_labels()} AS label_text, nodename, level + slope * 5 * 86400 AS forecast_bytes
    FROM (
        SELECT *, {tags("instance")}
        FROM {of("node_filesystem_free_bytes", "starts_with(m['device'], '/')", window=2 * 86400)})
    JOIN (
        SELECT t, cluster, {tags("instance")}, min({tag("nodename")}) AS nodename
        FROM {of("node_uname_info")} GROUP BY ALL
    ) USING (t, cluster, instance)
    WHERE forecast_bytes < 0"""
