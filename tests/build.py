"""Helpers for building small input tables."""

from __future__ import annotations

import json
import random
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from watchtally.sources.tables import SCHEMAS

BASE_TIME = datetime(2024, 3, 1, tzinfo=UTC)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``BASE_TIME``."""
    return BASE_TIME + timedelta(seconds=seconds)


def micros(moment: datetime | float) -> int:
    """Convert a datetime, or seconds after ``BASE_TIME``, to epoch microseconds as returned by ``collect_rows``."""
    moment = moment if isinstance(moment, datetime) else timestamp_at(moment)
    return (moment - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


def as_json(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def sample(
    metric: str, seconds: float, value: float, /, cluster: str = "c", **labels: str
) -> dict:
    timestamps = {"ts": timestamp_at(seconds), "received_at": timestamp_at(seconds)}
    return {
        "cluster": cluster,
        "metric": metric,
        "labels": as_json(labels),
        "value": float(value),
        **timestamps,
    }


def gauge_samples(
    metric: str, value: float, /, minutes: Iterable[int] = range(5), **labels: str
) -> list[dict]:
    """Build one sample per minute for a constant gauge."""
    return [sample(metric, 60 * minute, value, **labels) for minute in minutes]


def counter_samples(
    metric: str,
    rate_per_minute: float,
    /,
    minutes: Iterable[int] = range(5),
    **labels: str,
) -> list[dict]:
    """Build one sample per minute for a counter with a constant rate."""
    return [
        sample(metric, 60 * minute, rate_per_minute * minute, **labels)
        for minute in minutes
    ]


def random_counter_samples(
    seed: int, metric: str = "m", n_series: int = 8, n_samples: int = 120
) -> list[dict]:
    """Generate counters with jitter, gaps, resets, boundary samples, duplicates, missing labels and non-finite values."""
    rng, rows = random.Random(seed), []
    for series_idx in range(n_series):
        labels = {
            "pod": f"p{series_idx}",
            **({"zone": rng.choice(["east", "west"])} if series_idx % 3 else {}),
        }
        seconds, value = -3000.0, 0.0
        for _ in range(n_samples):
            seconds += rng.choice(
                [20, 30, 60, 60, 60, 61.25, 240, 900] + [5000] * (rng.random() < 0.1)
            )
            seconds = 300 * (seconds // 300 + 1) if rng.random() < 0.1 else seconds
            value = (
                rng.randrange(5)
                if rng.random() < 0.08
                else value + rng.choice([0, 1, 2.5, 40])
            )
            reported_value = (
                float(rng.choice(["nan", "inf", "-inf"]))
                if rng.random() < 0.05
                else value
            )
            rows += [
                sample(metric, seconds, reported_value, f"c{series_idx % 2}", **labels)
            ] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            [(column, _ARROW_TYPES.get(dtype, dtype)) for column, dtype in columns]
        ),
    )


def create_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def append_to_tables(folder: Path, **tables: Iterable[Mapping] | pa.Table) -> str:
    """Append one Parquet file to each named table in a data directory."""
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        table = rows if isinstance(rows, pa.Table) else arrow_table(name, rows)
        pq.write_table(
            table, folder / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def load(data_dir: str | Path, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{name}.parquet"))
