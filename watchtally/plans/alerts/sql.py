"""DuckDB reference queries for the alert handling jobs."""

from __future__ import annotations

from watchtally.plans.sql_parts import EVAL_TS

_REPORTS = """(
    SELECT DISTINCT cluster, make_timestamp(epoch_us(ts)) AS ts, alertname, coalesce(severity, '') AS severity,
           coalesce(namespace, '') AS namespace, coalesce(instance, '') AS instance, alertstate = 'firing' AS fires
    FROM alert_states)"""

ALERT_INHIBIT_ROUTE_SQL = f"""
    SELECT * EXCLUDE (fires),
           CASE WHEN severity IN ('warning', 'info') AND bool_or(severity = 'critical') OVER namesakes THEN 1
                WHEN severity = 'info' AND bool_or(severity = 'warning') OVER namesakes THEN 2
                WHEN severity = 'info' AND (bool_or(alertname = 'InfoInhibitor') OVER neighbours
                     OR NOT bool_or(severity IN ('warning', 'critical')) OVER neighbours) THEN 3 END AS muted_by,
           if(alertname IN ('InfoInhibitor', 'Watchdog'), 'meta', 'default') AS route
    FROM {_REPORTS} WHERE fires
    WINDOW neighbours AS (PARTITION BY cluster, ts, namespace),
           namesakes AS (PARTITION BY cluster, ts, namespace, alertname)"""

ALERT_INFO_INHIBITOR_SQL = f"""
    SELECT cluster, ts, namespace, count(DISTINCT (alertname, instance)) AS n_info
    FROM {_REPORTS} ANTI JOIN (
        FROM {_REPORTS} WHERE fires AND severity IN ('warning', 'critical') AND alertname <> 'InfoInhibitor'
    ) USING (cluster, ts, namespace)
    WHERE severity = 'info' GROUP BY ALL"""

ALERT_HEARTBEAT_SQL = f"""
    WITH grid AS (
        SELECT cluster, unnest(generate_series(min(slot), max(slot))) * 300 AS t
        FROM (SELECT cluster, epoch_us(ts) // 300000000 + 1 AS slot FROM alert_states) GROUP BY cluster),
    beats AS (SELECT cluster, ts FROM {_REPORTS} WHERE fires AND alertname = 'Watchdog')
    SELECT eval_ts, g.cluster, 1::DOUBLE AS value, ts AS last_seen,
           coalesce(ts >= eval_ts - INTERVAL 5 MINUTES, false) AS delivered
    FROM (SELECT cluster, {EVAL_TS} FROM grid) g ASOF LEFT JOIN beats b ON g.cluster = b.cluster AND eval_ts > ts"""
