"""Tests that approximate and forecasting jobs stay within their stated error bounds."""

from __future__ import annotations

import json
import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pyarrow.compute as pc
import pytest

from tests.build import append_to_tables, load, micros, sample
from tests.compare import assert_same_rows, collect_rows, run_sql, read_output_rows
from tests.plain import (
    MICROS_PER_SECOND,
    format_labels,
    predict_linear_at,
    group_by_series,
    group_by_window,
)
from watchtally.plans.capacity.backtest import volume_forecast_backtest
from watchtally.plans.series.browse import series_cardinality_approx
from watchtally.plans.series.statistics import memory_quantiles_approx

FREE_SPACE = "kubelet_volume_stats_available_bytes"
MEMORY = "container_memory_working_set_bytes"
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def load_samples(input_dir: str, metric: str) -> list[dict]:
    return (
        load(input_dir, "metric_samples")
        .filter(pc.field("metric") == metric)
        .to_pylist()
    )


def test_approx_series_cardinality_is_within_five_percent(spark, data_dir, tmp_path):
    high_cardinality_rows = [
        sample("crowd", 86400 * (n % 3), math.nan, pod=str(n % 40_000))
        for n in range(90_000)
    ]
    append_to_tables(tmp_path, metric_samples=high_cardinality_rows)
    input_dir = append_to_tables(
        tmp_path, metric_samples=load(data_dir, "metric_samples")
    )
    exact_counts_sql = """
        SELECT metric, day, count(*), count(DISTINCT (cluster, labels))
        FROM (SELECT *, make_timestamp(epoch_us(ts))::DATE AS day FROM metric_samples) GROUP BY metric, ROLLUP (day)"""
    expected = {
        row[:3]: row[3] for row in collect_rows(run_sql(exact_counts_sql, input_dir))
    }
    actual = {
        row[:3]: row[3]
        for row in collect_rows(series_cardinality_approx(spark, input_dir))
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_memory_quantile_rank_error_is_within_half_a_percent(
    spark, rough_dir, tmp_path
):
    rng = random.Random(11)
    rows = [
        sample(MEMORY, n, rng.lognormvariate(20, 2), image="i", pod=str(n % 7))
        for n in range(30_000)
    ]
    rows += [sample(MEMORY, -1, 1e18, image="i")] * 15_000 + load_samples(
        rough_dir, MEMORY
    )
    groups = defaultdict(list)
    for (cluster, _, labels_json), points in group_by_series(rows).items():
        if (labels := json.loads(labels_json)).get("image"):
            groups[cluster, labels.get("namespace", "")] += [
                value for _, value in points
            ]

    actual = collect_rows(
        memory_quantiles_approx(spark, append_to_tables(tmp_path, metric_samples=rows))
    )
    assert sorted(row[:3] for row in actual) == sorted(
        (*group, q) for group in groups for q in ("0.5", "0.9", "0.99")
    )
    for cluster, namespace, quantile, n_samples, estimate in actual:
        values = sorted(groups[cluster, namespace])
        assert n_samples == len(values) and values[0] <= estimate <= values[-1]
        assert (
            bisect_left(values, estimate) <= (float(quantile) + 0.005) * n_samples + 1
        )
        assert (
            bisect_right(values, estimate) >= (float(quantile) - 0.005) * n_samples - 1
        )


@pytest.mark.parametrize("tables", ["small_dir", "data_dir", "rough_dir"])
def test_model_error_is_at_most_five_percent_above_linear_baseline(
    spark, request, out_dir, tables
):
    input_dir = request.getfixturevalue(tables)
    expected = []
    for (cluster, _, labels), history in group_by_series(
        load_samples(input_dir, FREE_SPACE)
    ).items():
        recent = group_by_window(history, 300, 3600)
        for hour, points in group_by_window(history, 6 * 3600, 3600).items():
            if len(points) >= 5 and hour in recent:
                actual = (
                    recent[hour + MICROS_PER_HOUR][-1][1]
                    if hour + MICROS_PER_HOUR in recent
                    else None
                )
                expected.append(
                    (
                        hour,
                        cluster,
                        format_labels(labels),
                        float(predict_linear_at(points, hour + MICROS_PER_HOUR)),
                        actual,
                    )
                )

    forecasts = collect_rows(volume_forecast_backtest(spark, input_dir, out_dir))
    assert_same_rows([row[:5] for row in forecasts], expected)
    assert all(math.isfinite(row[5]) for row in forecasts)
    errors = [
        sum(abs(row[column] - row[4]) for row in forecasts if row[4] is not None)
        for column in (3, 5)
    ]
    assert errors[1] <= 1.05 * errors[0]
    assert_same_rows(
        read_output_rows(
            spark, out_dir, "forecast_errors", "line_error", "model_error"
        ),
        [errors],
    )


def test_model_learns_periodic_cleanup(spark, tmp_path):
    freed_bytes = 470
    sawtooth = [
        sample(FREE_SPACE, 120 * n, 1000 - 10 * n % freed_bytes) for n in range(400)
    ]
    forecasts = sorted(
        collect_rows(
            volume_forecast_backtest(
                spark, append_to_tables(tmp_path, metric_samples=sawtooth)
            ).dropna()
        )
    )[1:]
    assert max(abs(predicted - actual) for *_, actual, predicted in forecasts) < 1e-6
    assert (
        max(abs(baseline - actual) for *_, baseline, actual, _ in forecasts)
        > freed_bytes / 4
    )


def test_forecasts_have_no_lookahead_bias(spark, data_dir, tmp_path):
    rows = load_samples(data_dir, FREE_SPACE)
    full_forecasts = collect_rows(
        volume_forecast_backtest(spark, data_dir).drop("actual_bytes")
    )
    cutoff = sorted(row[0] for row in full_forecasts)[len(full_forecasts) // 2]
    truncated_dir = append_to_tables(
        tmp_path, metric_samples=[row for row in rows if micros(row["ts"]) < cutoff]
    )
    truncated_forecasts = collect_rows(
        volume_forecast_backtest(spark, truncated_dir).drop("actual_bytes")
    )
    assert_same_rows(
        truncated_forecasts, [row for row in full_forecasts if row[0] <= cutoff]
    )
