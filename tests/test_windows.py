"""Tests comparing the time series operators with a pure-Python reference implementation on irregular series."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest

from tests.build import create_df, micros, sample, random_counter_samples
from tests.compare import assert_same_rows
from tests.plain import reduce_window, group_by_series, group_by_window
from watchtally.functions.labels import SERIES_KEY
from watchtally.functions.selectors import select
from watchtally.operators.instants import instant_values

SAMPLES = random_counter_samples(
    seed=1, n_series=6, n_samples=60
) + random_counter_samples(seed=2, metric="other", n_series=2)
ALL_SERIES = select("m")


def expected_per_series(
    samples: list[dict], range_fn: str, window: int, step: int, horizon: int = 0
) -> list[tuple]:
    rows = [
        (
            eval_ts,
            *series_key,
            reduce_window(range_fn, points, eval_ts, window, horizon),
        )
        for series_key, series_points in group_by_series(samples).items()
        if series_key[1] == "m"
        for eval_ts, points in group_by_window(series_points, window, step).items()
    ]
    return [row for row in rows if row[-1] is not None]


def resample_samples(resolution: int) -> list[dict]:
    return [
        sample(
            metric,
            (eval_ts - micros(0)) // 1_000_000,
            value,
            cluster,
            **json.loads(labels),
        )
        for eval_ts, cluster, metric, labels, value in expected_per_series(
            SAMPLES, "last", 300, resolution
        )
    ]


@pytest.mark.parametrize("step", [60, 77, 300, 420])
def test_instant_values(spark, step):
    values_df = instant_values(
        create_df(spark, "metric_samples", SAMPLES), ALL_SERIES, step=step
    )
    assert_same_rows(
        values_df.select("eval_ts", *SERIES_KEY, "value"),
        expected_per_series(SAMPLES, "last", 300, step),
    )
