"""DuckDB queries that compute the results of the SLO jobs."""

from __future__ import annotations

from watchtally.plans.sql_parts import (
    EVAL_TS,
    finite_samples_sql,
    of,
    run_start,
    tag,
    tags,
    windows,
)

_DURATION_METRIC = "apiserver_request_slo_duration_seconds"
_VERB_CLASS = """CASE WHEN m['verb'] IN ('LIST', 'GET') THEN 'read'
                      WHEN m['verb'] IN ('POST', 'PUT', 'PATCH', 'DELETE') THEN 'write' END"""
_NOT_STREAMING = (
    f"{tag('subresource')} NOT IN ('proxy', 'attach', 'log', 'exec', 'portforward')"
)
_REQUESTS_FILTER = "metric = 'apiserver_request_total' AND m['job'] = 'apiserver'"
_VALID_REQUESTS_FILTER = f"{_REQUESTS_FILTER} AND m['code'] SIMILAR TO '[2-5]..' AND {_VERB_CLASS} IS NOT NULL"
_LATENCY_THRESHOLD_FILTER = f"""m['le'] = CASE WHEN {_VERB_CLASS} = 'write' OR {tag("scope")} IN ('resource', '') THEN '1'
                              WHEN m['scope'] = 'namespace' THEN '5' WHEN m['scope'] = 'cluster' THEN '30' END"""
_SLI_ROLE = f"""CASE WHEN metric = 'apiserver_request_total' THEN if({tag("code")} SIMILAR TO '5..', 'failed', 'other')
                 WHEN metric = '{_DURATION_METRIC}_count' THEN 'timed'
                 WHEN metric = '{_DURATION_METRIC}_bucket' AND {_LATENCY_THRESHOLD_FILTER} THEN 'quick' END"""
_SLI_AGGREGATES = """
    coalesce(sum(amount) FILTER (role IN ('failed', 'other')), 0) AS total,
    coalesce(sum(amount) FILTER (role = 'failed'), 0) AS errors,
    coalesce(sum(amount) FILTER (role = 'timed'), 0) - coalesce(sum(amount) FILTER (role = 'quick'), 0) AS slow"""

REQUEST_INCREASE_SLIDING_SQL = f"""
    SELECT {EVAL_TS}, cluster, {tags("code", "verb")}, sum(increase) AS increase
    FROM {windows(_VALID_REQUESTS_FILTER, 3600, 180)} WHERE n > 1 GROUP BY ALL"""

ROLLUP_LATE_MERGE_SQL = f"""
    SELECT {EVAL_TS}, cluster, {tags("code", "verb")}, sum(increase) AS increase, max(load_day) AS last_load_day
    FROM {windows(_VALID_REQUESTS_FILTER, 3600, 3600)} WHERE n > 1 GROUP BY ALL"""

LATENCY_MEAN_SLOW_SHARE_SQL = f"""
    SELECT eval_ts, cluster, verb, requests, 1000 * spent / requests AS mean_ms,
           (requests - quick) / requests AS slow_share
    FROM (
        SELECT {EVAL_TS}, cluster, {tags("verb")}, sum(increase) FILTER (metric = '{_DURATION_METRIC}_count') AS requests,
               sum(increase) FILTER (metric = '{_DURATION_METRIC}_sum') AS spent,
               sum(increase) FILTER (metric = '{_DURATION_METRIC}_bucket' AND m['le'] = '1') AS quick
        FROM {windows(f"starts_with(metric, '{_DURATION_METRIC}')")} GROUP BY ALL)
    WHERE requests + spent + quick IS NOT NULL"""

LATENCY_QUANTILES_SQL = rf"""
    WITH buckets AS (
        SELECT t, cluster, {tags("resource")}, {_VERB_CLASS} AS verb_class, try_cast(m['le'] AS DOUBLE) AS bound,
               sum(increase) AS seen
        FROM {of(f"{_DURATION_METRIC}_bucket", "m['job'] = 'apiserver'")}
        WHERE n > 1 AND {_NOT_STREAMING} AND verb_class IS NOT NULL AND (isfinite(bound) OR m['le'] = '+Inf')
        GROUP BY ALL),
    ladders AS (
        SELECT t, cluster, resource, verb_class, list(bound ORDER BY bound) AS bounds,
               list(seen ORDER BY bound) AS counts
        FROM buckets GROUP BY ALL HAVING len(bounds) > 1 AND isinf(bounds[-1]) AND counts[-1] > 0),
    targets AS (
        SELECT *, quantile::DOUBLE * counts[-1] AS target
        FROM (SELECT *, unnest(['0.5', '0.9', '0.99']) AS quantile FROM ladders)),
    found AS (
        SELECT *, list_position(list_transform(counts, lambda seen: seen >= target), true) AS place,
               coalesce(bounds[place - 1], 0) AS bound_below, coalesce(counts[place - 1], 0) AS count_below
        FROM targets)
    SELECT {EVAL_TS}, cluster, resource, verb_class, quantile,
           bound_below + if(isinf(bounds[place]), 0,
               (bounds[place] - bound_below) * (target - count_below) / (counts[place] - count_below)) AS seconds
    FROM found"""

_BURN_RATE_SUBQUERY = f"""(
    WITH pairs AS (
        SELECT cluster, {_VERB_CLASS} AS verb_class, {_SLI_ROLE} AS role, us // 1000000 AS later,
               lag(us) OVER w // 1000000 AS earlier,
               if(value < lag(value) OVER w, value, value - lag(value) OVER w) AS amount
        FROM {finite_samples_sql("starts_with(metric, 'apiserver_request_') AND m['job'] = 'apiserver'")}
        WHERE metric = 'apiserver_request_total' OR {_NOT_STREAMING}
        WINDOW w AS (PARTITION BY cluster, metric, labels ORDER BY us)),
    sized AS (
        SELECT *, unnest(['5m', '30m', '1h', '2h', '6h', '1d', '3d']) AS window_name,
               unnest([300, 1800, 3600, 7200, 21600, 86400, 259200]) AS length
        FROM pairs WHERE verb_class IS NOT NULL AND role IS NOT NULL)
    SELECT t, cluster, window_name, verb_class, {_SLI_AGGREGATES}, (slow + errors) / total AS burn_rate
    FROM (SELECT *, unnest(generate_series((later // 300 + 1) * 300, earlier + length, 300)) AS t FROM sized)
    GROUP BY t, cluster, window_name, verb_class HAVING total > 0)"""

SLO_BURN_RATE_SQL = f"SELECT {EVAL_TS}, * EXCLUDE (t) FROM {_BURN_RATE_SUBQUERY}"

SLO_MULTI_WINDOW_ALERT_SQL = f"""
    WITH burns AS (SELECT t, cluster, window_name, sum(burn_rate) AS burn FROM {_BURN_RATE_SUBQUERY} GROUP BY ALL),
    rules(long_window, short_window, most, hold) AS (
        VALUES ('1h', '5m', 0.144, 120), ('6h', '30m', 0.06, 900), ('1d', '2h', 0.03, 3600), ('3d', '6h', 0.01, 10800)),
    burning AS (
        SELECT *, {run_start("cluster, long_window", 300)} AS run
        FROM rules
        JOIN (SELECT t, cluster, window_name AS long_window, burn AS long_burn FROM burns) USING (long_window)
        JOIN (SELECT t, cluster, window_name AS short_window, burn AS short_burn FROM burns)
            USING (t, cluster, short_window)
        WHERE long_burn > most AND short_burn > most)
    SELECT {EVAL_TS}, cluster, long_window, long_burn, short_burn,
           t - min(t) OVER (PARTITION BY cluster, long_window, run) >= hold AS firing
    FROM burning"""

_AVAILABILITY_FILTER = f"{_VALID_REQUESTS_FILTER} OR metric IN ('{_DURATION_METRIC}_count', '{_DURATION_METRIC}_bucket')"

SLO_AVAILABILITY_30D_SQL = f"""
    WITH hourly AS (
        SELECT t, cluster, metric, {tags("verb")}, {_VERB_CLASS} AS own_class, {_SLI_ROLE} AS role,
               if(metric = 'apiserver_request_total', [m['code']], [{tag("scope")}, {tag("le")}]) AS kept,
               sum(increase) AS amount
        FROM {windows(_AVAILABILITY_FILTER, 3600, 180)}
        WHERE n > 1 AND (SELECT (epoch_us(max(ts)) // 86400000000 + 1) * 86400 FROM metric_samples) - t
              BETWEEN 0 AND 30 * 86400 - 1
        GROUP BY ALL),
    monthly AS (
        SELECT cluster, metric, verb, own_class, role, kept, avg(amount) * 720 AS amount
        FROM hourly WHERE own_class IS NOT NULL GROUP BY ALL)
    SELECT cluster, verb_class, total, 1 - (errors + slow) / total AS availability,
           100 * (availability - 0.99) AS error_budget
    FROM (
        SELECT cluster, verb_class, {_SLI_AGGREGATES}
        FROM (SELECT *, unnest([own_class, 'all']) AS verb_class FROM monthly) GROUP BY ALL)
    WHERE total > 0"""
