"""Backtest a one-hour forecast of free volume space against the linear baseline used by the alerts.

Linear regression works well for volumes that fill steadily, but poorly for those with periodic clean-ups. The model
estimates each volume's cycle from recent samples: the fill rate, the low-water mark before a clean-up, and the
space freed. If no clean-up was observed, it falls back to the linear forecast, clamped at zero. The model is
refitted every hour on past samples only, so no data leaks from the forecast period.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    regr_intercept,
    struct,
    try_divide,
    when,
)

from watchtally.functions.labels import with_label_text
from watchtally.functions.times import HOUR, LOOKBACK, seconds_between
from watchtally.operators.instants import INSTANT_KEYS, prefilter_samples, with_instants
from watchtally.plans.capacity.volumes import AVAILABLE
from watchtally.sinks.folders import resolve_output_dir
from watchtally.sinks.tables import append_to_table
from watchtally.sources.samples import read_samples
from watchtally.sources.tables import TableSource

HISTORY_WINDOW = 6 * HOUR
MIN_SAMPLES = 5
# To exclude noise, an increase counts as a clean-up only above this multiple of the largest sample-to-sample drop.
CLEAN_UP_FACTOR = 3
_VOLUME_KEYS = ("cluster", "labels")

log = logging.getLogger(__name__)


def hourly_fits(samples: DataFrame) -> DataFrame:
    """Fit the linear trend and clean-up cycle for each volume and hour with enough history.

    Each row also includes the ``latest`` value and the actual value one hour later.
    """
    x, value, change, gap = (col(name) for name in ("x", "value", "change", "gap"))
    window_spec = Window.partitionBy("eval_ts", *_VOLUME_KEYS)
    deduplicated = (
        prefilter_samples(samples, [AVAILABLE])
        .select(*_VOLUME_KEYS, "ts", "value")
        .distinct()
    )
    deltas = (
        with_instants(deduplicated, HISTORY_WINDOW, HOUR)
        .withColumn("x", seconds_between("eval_ts", "ts"))
        .withColumns(
            {
                "change": value - _previous_value(value, window_spec),
                "gap": x - _previous_value(x, window_spec),
            }
        )
        .withColumn(
            "is_clean_up",
            change
            > CLEAN_UP_FACTOR * greatest(-F.min(change).over(window_spec), lit(0.0)),
        )
    )

    is_clean_up = col("is_clean_up")
    fits = deltas.groupBy("eval_ts", *_VOLUME_KEYS).agg(
        count("*").alias("n_samples"),
        max_by(value, when(x >= -LOOKBACK, x)).alias("latest"),
        regr_intercept(value, x - HOUR).alias("line_bytes"),
        try_divide(
            F.sum(when(~is_clean_up, change)), F.sum(when(~is_clean_up, gap))
        ).alias("pace"),
        avg(when(is_clean_up, value - change)).alias("before_clean_up"),
        avg(when(is_clean_up, change)).alias("clean_up_change"),
        avg(when(is_clean_up, gap)).alias("clean_up_gap"),
    )
    next_fit = lead(struct("eval_ts", "latest")).over(
        Window.partitionBy(*_VOLUME_KEYS).orderBy("eval_ts")
    )
    actual_bytes = when(
        seconds_between("eval_ts", next_fit["eval_ts"]) == HOUR, next_fit["latest"]
    )
    has_history = (col("n_samples") >= MIN_SAMPLES) & col("latest").isNotNull()
    return fits.withColumn("actual_bytes", actual_bytes).where(has_history)


def predict_free_bytes() -> Column:
    """Predict free space one hour ahead for each row of ``hourly_fits``."""
    latest, slope = col("latest"), col("pace")
    # The volume keeps filling between the samples immediately before and after a clean-up.
    unobserved_change = slope * col("clean_up_gap")
    low_water_mark = col("before_clean_up") + unobserved_change / 2
    freed_bytes = col("clean_up_change") - unobserved_change
    extrapolated = latest + slope * HOUR
    cyclic_forecast = when(
        extrapolated < low_water_mark,
        low_water_mark + pmod(extrapolated - low_water_mark, freed_bytes),
    ).otherwise(extrapolated)
    forecast = when((slope < 0) & (freed_bytes > 0), cyclic_forecast).otherwise(
        col("line_bytes")
    )
    return greatest(forecast, when(latest >= 0, 0.0))


def volume_forecast_backtest(
    spark: SparkSession, data: TableSource, out_dir: str | None = None
) -> DataFrame:
    """Return hourly linear and model forecasts of each volume's free space, alongside the actual values.

    The total absolute error of each forecast is logged and appended to the ``forecast_errors`` table.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    predictions = hourly_fits(read_samples(spark, data)).withColumn(
        "predicted_bytes", predict_free_bytes()
    )
    output_cols = [
        *INSTANT_KEYS,
        "labels",
        "line_bytes",
        "actual_bytes",
        "predicted_bytes",
    ]
    forecasts = append_to_table(
        f"{out_dir}/forecasts", with_label_text(predictions.select(*output_cols))
    )
    errors = forecasts.agg(
        count("actual_bytes").alias("n_tested"),
        F.sum(_absolute_error(col("line_bytes"))).alias("line_error"),
        F.sum(_absolute_error(col("predicted_bytes"))).alias("model_error"),
    )
    log.info(
        "forecast errors: %s",
        append_to_table(f"{out_dir}/forecast_errors", errors).first(),
    )
    return forecasts


def _previous_value(column: Column, window_spec: WindowSpec) -> Column:
    return lag(column).over(window_spec.orderBy("ts"))


def _absolute_error(forecast: Column) -> Column:
    return F.abs(forecast - col("actual_bytes"))
