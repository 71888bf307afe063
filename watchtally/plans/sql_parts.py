"""DuckDB SQL fragments shared by each package's ``sql`` module.

The implementation is deliberately naive: every sample is copied into every window that contains it. ``t`` is the
evaluation time in epoch seconds, ``us`` is the sample time in epoch microseconds, and ``m`` is the label map.
"""

from __future__ import annotations

EVAL_TS = "make_timestamp(t * 1000000) AS eval_ts"


def parse_json_map(json_expr: str) -> str:
    return f"""coalesce(try(from_json({json_expr}, '"MAP(VARCHAR, VARCHAR)"')), MAP {{}})"""


def tag(name: str) -> str:
    """Return SQL for a label's value, defaulting to an empty string if the label is missing."""
    return f"coalesce(m['{name}'], '')"


def tags(*names: str) -> str:
    return ", ".join(f'{tag(name)} AS "{name}"' for name in names)


def format_labels(*excluded_labels: str, entries: str = "map_entries(m)") -> str:
    """Return SQL that formats non-empty labels as sorted ``key=value`` pairs, omitting ``excluded_labels``."""
    filtered_entries = f"list_filter({entries}, lambda e: e.value <> '' AND NOT list_contains({list(excluded_labels)}::VARCHAR[], e.key))"
    return f"coalesce(array_to_string(list_transform(list_sort({filtered_entries}), lambda e: e.key || '=' || e.value), ','), '')"


def finite_samples_sql(predicate: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT cluster, metric, labels, {parse_json_map("labels")} AS m, epoch_us(ts) AS us, value,
                   make_timestamp(epoch_us(received_at))::DATE AS load_day
            FROM (SELECT DISTINCT * FROM metric_samples WHERE isfinite(value)))
        WHERE {predicate})"""


def window_eval_times(window: int | str, step: int, sample_us: str = "us") -> str:
    """Return SQL that generates every evaluation time whose window contains the sample."""
    return f"unnest(generate_series(({sample_us} // 1000000 // {step} + 1) * {step}, {sample_us} // 1000000 + {window}, {step}))"


def windows(predicate: str, window: int = 300, step: int = 300) -> str:
    """Return a subquery with every range function per series and evaluation time; ``value`` is the latest value."""
    return f"""(
        SELECT t, cluster, metric, labels, any_value(m) AS m, arg_max(value, us) AS value, max(us) AS last_us,
               count(*) AS n, avg(value) AS mean, min(value) AS lowest, max(value) AS highest,
               sum(growth) AS increase, arg_max(growth / ((us - us_before) / 1e6), us) AS irate,
               count(*) FILTER (value < before) AS resets, count(*) FILTER (value <> before) AS changes,
               CASE WHEN count(*) > 1 THEN regr_slope(value, (us - t * 1000000) / 1e6) END AS slope,
               CASE WHEN count(*) > 1 THEN regr_intercept(value, (us - t * 1000000) / 1e6) END AS level,
               max(load_day) AS load_day
        FROM (
            SELECT *, lag(value) OVER w AS before, lag(us) OVER w AS us_before,
                   CASE WHEN value < before THEN value ELSE value - before END AS growth
            FROM (SELECT *, {window_eval_times(window, step)} AS t FROM {finite_samples_sql(predicate)})
            WINDOW w AS (PARTITION BY t, cluster, metric, labels ORDER BY us))
        GROUP BY t, cluster, metric, labels)"""


def of(
    metric: str, extra_predicate: str = "true", window: int = 300, step: int = 300
) -> str:
    """Return the ``windows`` subquery for a single metric."""
    return windows(f"metric = '{metric}' AND {extra_predicate}", window, step)


def firing(
    keys: str, hold_seconds: int, step: int = 300, condition: str = "true"
) -> str:
    """Return SQL that checks whether a key met ``condition`` at every evaluation in the last ``hold_seconds``."""
    window_spec = f"PARTITION BY {keys} ORDER BY t RANGE BETWEEN {hold_seconds} PRECEDING AND CURRENT ROW"
    return f"(count(*) FILTER ({condition}) OVER ({window_spec}) = {hold_seconds // step + 1})"


def run_start(keys: str, step: int) -> str:
    """Return SQL for a gaps-and-islands group ID that identifies each run of consecutive evaluations of a key."""
    return f"t - {step} * row_number() OVER (PARTITION BY {keys} ORDER BY t)"
