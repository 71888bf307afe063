"""Distributed minimum covariance determinant (MCD) estimation for any number of groups of any size.

The MCD estimate is the mean and covariance of the most concentrated fraction of a group's points. It is computed with
concentration steps (Rousseeuw and Van Driessen, 1999): select the closest points under the current estimate, refit,
and stop once the determinant no longer decreases. Each step is a single aggregation of moments by group and narrow
distance bucket (``shell``), so no task has to collect a group's points and the models stay in a DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    hypot,
    least,
    lit,
    log2,
    percentile_approx,
    rint,
    sqrt,
)

from watchtally.llm.common.arrays import matrix_to_list_array, flatten_lists
from watchtally.llm.common.batches import Columns, map_groups
from watchtally.llm.common.tables import Materializer, with_join_hint

_MODEL_SCHEMA = (
    "scope long, centre array<double>, whitener array<double>, log_determinant double"
)
_SHELLS_PER_DOUBLING, _MOST_DOUBLINGS = 16, 12
_MIN_IMPROVEMENT = 0.02
# Round points to multiples of this step so that floating-point sums do not depend on summation order.
_QUANTIZATION_STEP = 2.0**-10
_NORMAL_IQR = 1.349


def fit_models(
    points: DataFrame,
    floors: Sequence[float],
    support: float,
    max_steps: int,
    store: Materializer,
) -> DataFrame:
    """Fit one model per integer ``scope`` to the ``point`` arrays, ready to join and pass to ``with_distance``.

    ``support`` is the fraction of points used for each estimate. ``floors`` are per-dimension standard deviations that
    regularize the covariance when most points share a value in some dimension. Models are initialized at the medians.
    """
    n_dimensions = len(floors)
    models = store(_initial_models(points, floors))
    n_bytes = models.count() * 8 * (n_dimensions + 3) ** 2
    distance_bucket = F.floor(
        _SHELLS_PER_DOUBLING
        * log2(least(col("distance"), lit(2**_MOST_DOUBLINGS)) + _QUANTIZATION_STEP)
    )
    coordinates = [
        lit(1.0),
        *(
            rint(col("point")[i] / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
            for i in range(n_dimensions)
        ),
    ]
    moments = array(
        *(
            F.sum(coordinates[i] * coordinates[j])
            for i, j in zip(*np.tril_indices(n_dimensions + 1))
        )
    )
    refit = partial(_concentration_step, floors=np.array(floors), support=support)
    for step in range(max_steps):
        scored = with_distance(
            points.join(with_join_hint(models, n_bytes), "scope"), n_dimensions
        )
        shells = scored.groupBy("scope", distance_bucket.alias("shell")).agg(
            moments.alias("moments")
        )
        previous_models = models
        models = store(map_groups(shells, ["scope"], refit, _MODEL_SCHEMA))
        comparison = models.join(
            with_join_hint(
                previous_models.select("scope", col("log_determinant").alias("was")),
                n_bytes,
            ),
            "scope",
        )
        if (
            step
            and comparison.where(
                col("log_determinant") < col("was") - _MIN_IMPROVEMENT
            ).isEmpty()
        ):
            break
    return with_join_hint(models, n_bytes)


def with_distance(df: DataFrame, n_dimensions: int) -> DataFrame:
    """Add ``distance``, the Mahalanobis distance of ``point`` under the model in the same row."""
    flat_indices = count()
    whitened = (
        " + ".join(
            f"whitener[{next(flat_indices)}] * (point[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_dimensions)
    )
    return df.withColumn(
        "distance", sqrt(expr(" + ".join(f"pow({term}, 2)" for term in whitened)))
    )


def chi_square_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-square CDF at ``x`` using the series expansion of the incomplete gamma function."""
    shape, half_x = dof / 2, x / 2
    terms = (
        math.exp((shape + k) * math.log(half_x) - half_x - math.lgamma(shape + k + 1))
        for k in range(int(x) + 60)
    )
    return math.fsum(terms)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _initial_models(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    quartiles = [
        percentile_approx(col("point")[i], [0.25, 0.5, 0.75], 1000)
        for i in range(len(floors))
    ]
    stddevs = [(q[2] - q[0]) / _NORMAL_IQR for q in quartiles]
    scales = [hypot(stddev, lit(floor)) for stddev, floor in zip(stddevs, floors)]
    whitener = (
        1 / scales[i] if i == j else lit(0.0)
        for i, j in zip(*np.tril_indices(len(floors)))
    )
    return points.groupBy("scope").agg(
        array(*(q[1] for q in quartiles)).alias("centre"),
        array(*whitener).alias("whitener"),
        lit(math.inf).alias("log_determinant"),
    )


def _concentration_step(
    shells: pa.RecordBatch, scopes: np.ndarray, floors: np.ndarray, support: float
) -> Iterator[Columns]:
    """Refit each scope's model from its closest distance buckets, giving the boundary bucket a fractional weight."""
    n_dimensions = len(floors)
    moments = flatten_lists(shells["moments"])[0].reshape(len(shells), -1)
    bucket_ids = shells["shell"].to_numpy()
    lower = np.tril_indices(n_dimensions + 1)
    means = np.zeros((len(scopes) - 1, n_dimensions + 1, n_dimensions + 1))
    for mean, (start, end) in zip(means, pairwise(scopes)):
        sorted_moments = moments[start:end][np.argsort(bucket_ids[start:end])]
        counts = sorted_moments[:, 0]
        n_support = support * counts.sum()
        mean[lower] = mean.T[lower] = (
            np.clip((n_support - np.cumsum(counts)) / counts + 1, 0, 1)
            @ sorted_moments
            / n_support
        )

    centres = means[:, 0, 1:]
    # Consistency correction: truncating a normal distribution to its central points shrinks its variance by this factor.
    consistency_factor = (
        chi_square_cdf(chi_square_quantile(support, n_dimensions), n_dimensions + 2)
        / support
    )
    covariances = (
        means[:, 1:, 1:] - centres[:, :, None] * centres[:, None, :]
    ) / consistency_factor + np.diag(floors**2)
    whiteners = np.linalg.inv(np.linalg.cholesky(covariances))
    yield {
        "scope": shells["scope"].take(scopes[:-1]),
        "centre": matrix_to_list_array(centres),
        "whitener": matrix_to_list_array(whiteners[:, *np.tril_indices(n_dimensions)]),
        "log_determinant": np.linalg.slogdet(covariances).logabsdet,
    }
