"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from __future__ import annotations

from watchtally.plans.logs.sql import EVENTS
from watchtally.plans.payroll.sql import PAYROLL_MONTHLY_SQL
from watchtally.plans.rules.sql import BREACHES
from watchtally.plans.sql_parts import EVAL_TS, of, tag, tags, format_labels

PAYROLL_STREAM_UPDATE_SQL = PAYROLL_MONTHLY_SQL

LOG_INDEX_STREAM_SQL = f"""
    SELECT index_name, count(*) AS n_events, count(*) FILTER (parsed) AS n_parsed,
           count(*) FILTER (marked AND NOT parsed) AS n_failed, min(ts) AS first_ts, max(ts) AS last_ts
    FROM {EVENTS} GROUP BY ALL"""

LOG_RESEND_DEDUP_STREAM_SQL = """
    SELECT node, file_path, byte_offset, make_timestamp(epoch_us(ts)) AS ts, min(event_id) AS event_id,
           arg_min_null(message, event_id) AS message
    FROM log_lines GROUP BY ALL"""

RULE_RECORD_STREAM_SQL = f"""
    SELECT {EVAL_TS}, cluster, {tags("instance")}, sum(increase) / 300 AS bytes_per_second, count(*) AS n_series
    FROM {of("node_network_receive_bytes_total", "m['job'] = 'node-exporter'")}
    WHERE n > 1 AND {tag("device")} <> 'lo' GROUP BY ALL"""

ALERT_EPISODE_STREAM_SQL = f"""
    SELECT rule_id, cluster, {format_labels()} AS label_text, make_timestamp(since * 1000000) AS active_at,
           make_timestamp(min(t) FILTER (t - since >= for_seconds) * 1000000) AS fired_at,
           make_timestamp((max(t) + 60) * 1000000) AS resolved_at
    FROM {BREACHES} GROUP BY ALL"""
