"""DuckDB queries equivalent to the health checks."""

from __future__ import annotations

from watchtally.plans.sql_parts import (
    EVAL_TS,
    firing,
    of,
    tag,
    tags,
    format_labels,
    windows,
)

UP_COUNTS_WITHOUT_SQL = f"""
    SELECT {EVAL_TS}, cluster, {format_labels("instance", "pod", "node")} AS label_text,
           nullif(count(*) FILTER (value = 1), 0) AS n_up, nullif(count(*) FILTER (value = 0), 0) AS n_down
    FROM {of("up")} GROUP BY ALL"""

ALERT_TARGET_DOWN_SHARE_SQL = f"""
    SELECT {EVAL_TS}, * EXCLUDE (t), 100 * n_down / n_targets AS down_percent,
           {firing("cluster, job, namespace, service", 600)} AS firing
    FROM (
        SELECT t, cluster, {tags("job", "namespace", "service")}, count(*) AS n_targets,
               count(*) FILTER (value = 0) AS n_down
        FROM {of("up")} GROUP BY ALL)
    WHERE 10 * n_down > n_targets"""

ALERT_TARGET_MISSING_SQL = f"""
    WITH targets AS (SELECT t, cluster, {tags("job")}, value FROM {of("up")}),
    expected AS (
        SELECT *, unnest(['apiserver', 'kubelet', 'kube-scheduler', 'kube-controller-manager', 'kube-proxy']) AS job
        FROM (SELECT cluster, unnest(generate_series(min(t), max(t), 300)) AS t FROM targets GROUP BY cluster))
    SELECT {EVAL_TS}, cluster, job, n_series, {firing("cluster, job", 900)} AS firing
    FROM (
        SELECT t, cluster, job, count(value) AS n_series, count(*) FILTER (value = 1) AS n_healthy
        FROM expected LEFT JOIN targets USING (t, cluster, job) GROUP BY ALL)
    WHERE n_healthy = 0"""

QUORUM_CHECK_SQL = f"""
    SELECT {EVAL_TS}, * EXCLUDE (t), {firing("cluster, label_text", 180, 60, "insufficient")} AS firing
    FROM (
        SELECT t, cluster, {format_labels("instance")} AS label_text, count(*) AS n_members,
               count(*) FILTER (value = 1) AS n_healthy, n_healthy < (n_members + 1) / 2 AS insufficient
        FROM {of("up", "contains(m['job'], 'etcd')", step=60)} GROUP BY t, cluster, label_text)"""

LEADER_CHANGES_SUBQUERY_SQL = f"""
    WITH resampled AS (
        SELECT t AS instant, cluster, {format_labels("instance")} AS label_text, max(value) AS value
        FROM {of("etcd_server_leader_changes_seen_total", "contains(m['job'], 'etcd')", step=60)} GROUP BY ALL),
    pairs AS (
        SELECT *, lag(value) OVER (PARTITION BY t, cluster, label_text ORDER BY instant) AS before
        FROM (SELECT *, unnest(generate_series(instant + 60, instant + 900, 60)) AS t FROM resampled))
    SELECT {EVAL_TS}, * EXCLUDE (t), {firing("cluster, label_text", 300, 60)} AS firing
    FROM (
        SELECT t, cluster, label_text, sum(if(value < before, value, value - before)) AS elections
        FROM pairs GROUP BY ALL)
    WHERE elections >= 4"""

VERSION_SKEW_SQL = f"""
    SELECT {EVAL_TS}, cluster, len(versions) AS n_versions, versions, {firing("cluster", 900)} AS firing
    FROM (
        SELECT t, cluster,
               list_sort(list(DISTINCT regexp_replace({tag("git_version")}, '^(v[0-9]*.[0-9]*).*$', '\\1'))) AS versions
        FROM {of("kubernetes_build_info")} WHERE {tag("job")} NOT IN ('kube-dns', 'coredns') GROUP BY ALL)
    WHERE len(versions) > 1"""

CLIENT_ERROR_RATIO_SQL = f"""
    SELECT {EVAL_TS}, * EXCLUDE (t), failed / total AS error_ratio,
           {firing("cluster, instance, job, namespace", 900)} AS firing
    FROM (
        SELECT t, cluster, {tags("instance", "job", "namespace")}, sum(increase) AS total,
               sum(increase) FILTER (m['code'] SIMILAR TO '5..') AS failed
        FROM {of("rest_client_requests_total")} GROUP BY ALL)
    WHERE total > 0 AND failed / total > 0.01"""

CONFIG_HASH_COUNTS_SQL = f"""
    WITH members AS (
        SELECT t, cluster, {tags("namespace", "service")}, value, count(*) AS n_members
        FROM {of("alertmanager_config_hash")} GROUP BY ALL),
    services AS (
        SELECT *, {firing("cluster, namespace, service", 1200, condition="n_hashes > 1")} AS firing
        FROM (SELECT t, cluster, namespace, service, count(*) AS n_hashes FROM members GROUP BY ALL))
    SELECT {EVAL_TS}, cluster, namespace, service,
           if(value = floor(value), value::VARCHAR::HUGEINT::VARCHAR,
              rtrim(value::VARCHAR::DECIMAL(38, 21)::VARCHAR, '0'))
               AS config_hash,
           n_members, n_hashes, firing
    FROM members JOIN services USING (t, cluster, namespace, service)"""

MEMBERS_CRASH_LOOPING_SQL = f"""
    SELECT {EVAL_TS}, * EXCLUDE (t), n_looping / n_members AS looping_share,
           {firing("cluster, namespace, service", 300)} AS firing
    FROM (
        SELECT t, cluster, {tags("namespace", "service")}, count(*) AS n_looping
        FROM {of("process_start_time_seconds", "m['job'] = 'alertmanager'", window=600)} WHERE changes > 4 GROUP BY ALL)
    JOIN (
        SELECT t, cluster, {tags("namespace", "service")}, count(*) AS n_members
        FROM {of("up", "m['job'] = 'alertmanager'")} GROUP BY ALL
    ) USING (t, cluster, namespace, service)
    WHERE 2 * n_looping >= n_members"""

SHARD_COMPLETENESS_SQL = f"""
    SELECT {EVAL_TS}, cluster, total_shards, shard_variance, 2 ** total_shards - 1 - bits AS missing_mask,
           {firing("cluster", 900, condition="missing_mask <> 0 AND NOT isnan(missing_mask)")} AS firing
    FROM (
        SELECT t, cluster, max(value) AS total_shards, var_pop(value) AS shard_variance
        FROM {of("kube_state_metrics_total_shards", "m['job'] = 'kube-state-metrics'")} GROUP BY ALL)
    JOIN (
        SELECT t, cluster, sum(2 ** ordinal) AS bits
        FROM (
            SELECT t, cluster, {tags("shard_ordinal")}, max(value) AS ordinal
            FROM {of("kube_state_metrics_shard_ordinal", "m['job'] = 'kube-state-metrics'")} GROUP BY ALL)
        GROUP BY ALL
    ) USING (t, cluster)"""


def _queue_lag_sql(measure: str) -> str:
    return f"""(
        SELECT t, cluster, label_text, ingested - sent AS behind
        FROM (
            SELECT t, cluster, {format_labels()} AS label_text, {format_labels("remote_name", "url")} AS owner, {measure} AS sent
            FROM {of("prometheus_remote_storage_queue_highest_sent_timestamp_seconds")})
        JOIN (
            SELECT t, cluster, {format_labels("remote_name", "url")} AS owner, max({measure}) AS ingested
            FROM {of("prometheus_remote_storage_highest_timestamp_in_seconds")} GROUP BY ALL
        ) USING (t, cluster, owner))"""


REPLICATION_LAG_SQL = f"""
    SELECT {EVAL_TS}, cluster, label_text, behind AS lag_seconds, {firing("cluster, label_text", 900)} AS firing
    FROM {_queue_lag_sql("highest")} WHERE behind > 120"""

REPLICATION_SLIP_RATE_SQL = f"""
    SELECT {EVAL_TS}, cluster, label_text, greatest(behind / 300, 0) AS slip_rate
    FROM {_queue_lag_sql("increase")} WHERE behind IS NOT NULL"""

NETWORK_LOSS_ALERTS_SQL = f"""
    WITH amounts AS (
        SELECT t, cluster, {tags("instance", "device")}, split_part(metric, '_', 4) AS kind, sum(increase) AS amount
        FROM {windows("metric SIMILAR TO 'node_network_(receive|transmit)_(drop|errs|packets)_total'", 60, 60)}
        WHERE n > 1 AND {tag("device")} <> 'lo' GROUP BY ALL HAVING count(DISTINCT metric) = 2)
    SELECT {EVAL_TS}, cluster, instance, device, kind, amount / 60 AS per_second, amount / packets AS ratio
    FROM amounts LEFT JOIN (
        SELECT t, cluster, instance, device, amount AS packets FROM amounts WHERE kind = 'packets'
    ) USING (t, cluster, instance, device)
    WHERE kind = 'drop' AND ratio >= 0.005 AND NOT isnan(ratio) AND per_second >= 10
       OR kind = 'errs' AND (ratio >= 0.0001 AND NOT isnan(ratio) OR per_second >= 10)"""

INTERFACE_FLAPPING_SQL = f"""
    SELECT {EVAL_TS}, cluster, {format_labels()} AS label_text, changes AS n_changes,
           {firing("cluster, labels", 120, 60)} AS firing
    FROM {of("node_network_up", "m['job'] = 'node-exporter'", 120, 60)}
    WHERE changes > 2 AND {tag("device")} NOT SIMILAR TO 'veth.+'"""

CLOCK_SKEW_DRIFT_SQL = f"""
    SELECT {EVAL_TS}, cluster, {format_labels()} AS label_text, value AS offset_seconds, slope,
           {firing("cluster, labels", 600)} AS firing
    FROM (
        SELECT * REPLACE (if(lowest = highest, 0, slope) AS slope)
        FROM {of("node_timex_offset_seconds", "m['job'] = 'node-exporter'")} WHERE n > 1)
    WHERE value > 0.05 AND slope >= 0 OR value < -0.05 AND slope <= 0"""

OUTLIER_FROM_MEDIAN_SQL = f"""
    SELECT {EVAL_TS}, cluster, instance, device, mtu, median(mtu) OVER namesakes AS median_mtu,
           if(mtu > median_mtu, 'high', 'low') AS side
    FROM (
        SELECT t, cluster, {tags("instance", "device")}, max(value) AS mtu
        FROM {of("node_network_mtu_bytes")} GROUP BY ALL)
    SEMI JOIN (
        SELECT t, cluster, {tags("instance", "device")} FROM {of("node_network_up")} WHERE value > 0
    ) USING (t, cluster, instance, device)
    WHERE device <> 'lo' WINDOW namesakes AS (PARTITION BY t, cluster, device)
    QUALIFY mtu <> median_mtu AND mtu IN (min(mtu) OVER namesakes, max(mtu) OVER namesakes)"""

POD_NOT_READY_SQL = f"""
    SELECT {EVAL_TS}, * EXCLUDE (t), {firing("cluster, namespace, pod", 900)} AS firing
    FROM (
        SELECT t, cluster, {tags("namespace", "pod")}, min(m['phase']) AS phase
        FROM {of("kube_pod_status_phase", "m['phase'] IN ('Pending', 'Unknown', 'Failed')")}
        WHERE value > 0 GROUP BY ALL)
    JOIN (
        SELECT t, cluster, {tags("namespace", "pod")}, min({tag("owner_kind")}) AS owner_kind
        FROM {of("kube_pod_owner")} WHERE value > 0 AND {tag("owner_kind")} <> 'Job' GROUP BY ALL
    ) USING (t, cluster, namespace, pod)"""

ROLLOUT_STUCK_SQL = f"""
    SELECT {EVAL_TS}, * EXCLUDE (t), {firing("cluster, namespace, deployment", 900)} AS firing
    FROM (
        SELECT t, cluster, {tags("namespace", "deployment")},
               max(value) FILTER (metric = 'kube_deployment_spec_replicas') AS wanted,
               max(value) FILTER (metric = 'kube_deployment_status_replicas_available') AS available
        FROM {windows("starts_with(metric, 'kube_deployment_')")} GROUP BY ALL)
    SEMI JOIN (
        SELECT t, cluster, {tags("namespace", "deployment")}
        FROM {of("kube_deployment_status_replicas_updated", window=600)} WHERE changes = 0
    ) USING (t, cluster, namespace, deployment)
    WHERE wanted > available"""

JOB_OVERRUN_SQL = f"""
    SELECT {EVAL_TS}, cluster, {tags("namespace", "job_name")}, min(t - value) AS age_seconds
    FROM {of("kube_job_status_start_time")}
    SEMI JOIN (FROM {of("kube_job_status_active")} WHERE value > 0) USING (t, cluster, labels)
    GROUP BY ALL HAVING age_seconds > 43200"""

_HOSTS = f"""(
    SELECT t, cluster, {tags("ceph_daemon")}, min({tag("hostname")}) AS hostname
    FROM {of("ceph_osd_metadata")} GROUP BY ALL)"""

ALERT_MEMBERS_DOWN_TEXT_SQL = f"""
    SELECT {EVAL_TS}, cluster, n_total, n_down, concat(n_down, ' of ', n_total, ' down: ', entries) AS summary
    FROM (
        SELECT t, cluster, count(*) AS n_total, count(*) FILTER (value = 0) AS n_down,
               string_agg(entry, ', ' ORDER BY entry) FILTER (value = 0) AS entries
        FROM (
            SELECT *, hostname || ' : ' || ceph_daemon AS entry
            FROM (SELECT t, cluster, {tags("ceph_daemon")}, value FROM {of("ceph_osd_up")})
            LEFT JOIN {_HOSTS} USING (t, cluster, ceph_daemon))
        GROUP BY ALL)
    WHERE 10 * n_down >= n_total"""

OUTLIER_FROM_MEAN_SQL = f"""
    SELECT {EVAL_TS}, cluster, {format_labels()} AS label_text, hostname, value, mean_value,
           abs(value - mean_value) / mean_value AS deviation, {firing("cluster, labels", 300)} AS firing
    FROM (
        SELECT *, {tags("ceph_daemon")}, avg(value) OVER (PARTITION BY t, cluster, {tag("job")}) AS mean_value
        FROM {of("ceph_osd_numpg")} WHERE value > 0)
    JOIN {_HOSTS} USING (t, cluster, ceph_daemon) WHERE deviation > 0.30"""

MONITOR_QUORUM_AT_RISK_SQL = f"""
    SELECT {EVAL_TS}, cluster, n_monitors, n_in_quorum, {firing("cluster", 60, 60)} AS firing
    FROM (
        SELECT t, cluster, count(*) FILTER (metric = 'ceph_mon_metadata') AS n_monitors,
               count(*) FILTER (metric = 'ceph_mon_quorum_status' AND value = 1) AS n_in_quorum
        FROM {windows("starts_with(metric, 'ceph_mon_')", step=60)} GROUP BY ALL)
    SEMI JOIN (FROM {of("ceph_health_detail", "m['name'] = 'MON_DOWN'", step=60)} WHERE value = 1) USING (t, cluster)
    WHERE n_monitors > 0 AND n_in_quorum = n_monitors // 2 + 1"""

BROKER_THROUGHPUT_TOTAL_SQL = f"""
    SELECT {EVAL_TS}, sum(rate) FILTER (metric = 'pulsar_rate_in') AS rate_in,
           sum(rate) FILTER (metric = 'pulsar_rate_out') AS rate_out, count(DISTINCT (cluster, topic)) AS n_topics
    FROM (
        SELECT t, cluster, metric, {tags("topic")}, avg(value) AS rate
        FROM {windows("metric IN ('pulsar_rate_in', 'pulsar_rate_out')")} GROUP BY ALL)
    GROUP BY ALL"""

CACHE_HIT_RATIO_SQL = f"""
    SELECT {EVAL_TS}, cluster, hits, misses, hits / (hits + misses) * 100 AS hit_percent
    FROM (SELECT t, cluster, sum(value) AS hits FROM {of("pulsar_ml_cache_hits_rate")} GROUP BY ALL)
    JOIN (SELECT t, cluster, sum(value) AS misses FROM {of("pulsar_ml_cache_misses_rate")} GROUP BY ALL)
    USING (t, cluster)"""

DUPLICATE_OPEN_SHARE_SQL = f"""
    SELECT *, n_duplicated / n_open * 100 AS duplicated_percent
    FROM (
        SELECT {EVAL_TS}, cluster, namespace, sum(copies)::BIGINT AS n_open,
               count(*) FILTER (copies > 1) AS n_duplicated
        FROM (SELECT t, cluster, {tags("namespace", "key")}, count(*) AS copies FROM {of("doc_info")} GROUP BY ALL)
        GROUP BY ALL)
    WHERE n_duplicated > 0"""
