"""Readers for input tables and helpers for the small configuration tables used to build query plans."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchtally.session import apply_tuning_defaults
from watchtally.sinks.folders import exists, is_folder, escape_glob

# A job's input tables: either a directory with one ``<name>.parquet`` file or subdirectory per table, or a mapping
# of table names to DataFrames. The DataFrames may come from any source and be filtered to any time range.
TableSource = str | Mapping[str, DataFrame]

SCHEMAS = {
    "timesheet_rows": """
        line_id bigint, upload_id bigint, uploaded_at timestamp, id bigint, first_name string,
        middle_name string, last_name string, date string, company_id bigint, company_name string,
        check_in string, check_out string, break_time_check_in string, break_time_check_out string,
        ot_check_in string, ot_check_out string, salary_per_hour string, salary_per_month string, bonus string""",
    "bucket_objects": "object_name string, uploaded_at timestamp, content binary",
    "payroll_runs": "run_id bigint, requested_at timestamp, file_param string",
    "log_lines": "event_id bigint, node string, file_path string, byte_offset bigint, ts timestamp, message string",
    "log_inputs": "input_id bigint, path_glob string, tags string",
    "pod_containers": """
        resource_version bigint, container_id string, namespace string, pod_name string, pod_ip string,
        node string, image string, labels string""",
    "topic_messages": "message_id bigint, topic string, published_at timestamp, schema_version int, payload binary",
    "metric_samples": "cluster string, metric string, labels string, ts timestamp, value double, received_at timestamp",
    "scrape_results": "scrape_id bigint, cluster string, scraped_at timestamp, target_labels string, samples string",
    "record_rules": """
        rule_id bigint, record_name string, source_metric string, matchers string, range_fn string,
        range_seconds int, agg string, by_labels string, add_labels string""",
    "alert_rules": """
        rule_id bigint, alertname string, metric string, matchers string, comparison string, threshold double,
        for_seconds int, severity string, summary_template string""",
    "alert_states": """
        cluster string, ts timestamp, alertname string, severity string, namespace string, instance string,
        alertstate string""",
}
SCHEMAS |= {
    "exporter_samples": SCHEMAS["metric_samples"],
    "relay_scrapes": SCHEMAS["scrape_results"],
}

# Spark config key and default value for the maximum number of rows in a configuration table.
CONFIG_ROWS_SETTING = "spark.watchtally.mostConfigRows"
MOST_CONFIG_ROWS = 50_000
MAX_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_BATCH = 64 * 2**30


def has_table(spark: SparkSession, data: TableSource, name: str) -> bool:
    return (
        name in data
        if isinstance(data, Mapping)
        else exists(spark, f"{data}/{name}.parquet")
    )


def read_table(spark: SparkSession, data: TableSource, name: str) -> DataFrame:
    reader = apply_tuning_defaults(spark).read.schema(SCHEMAS[name])
    return (
        _get_provided_table(data, name)
        if isinstance(data, Mapping)
        else reader.parquet(escape_glob(f"{data}/{name}.parquet"))
    )


def stream_table(spark: SparkSession, data: TableSource, name: str) -> DataFrame:
    """Stream a table's new files in size-limited micro-batches. A provided DataFrame must already be streaming."""
    reader = (
        apply_tuning_defaults(spark)
        .readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", BYTES_PER_BATCH)
    )
    if isinstance(data, Mapping):
        return _get_provided_table(data, name)
    if is_folder(spark, f"{data}/{name}.parquet"):
        return reader.parquet(escape_glob(f"{data}/{name}.parquet"))
    # The file stream source accepts a single file only as a glob pattern.
    return reader.parquet(escape_glob(f"{data}/") + f"{{{name}.parquet}}")


def collect_config_rows(config_df: DataFrame) -> list[Row]:
    """Collect a manually maintained configuration table, such as rules or inputs, for building a query plan.

    Raises ``ValueError`` rather than truncating if the table exceeds the ``CONFIG_ROWS_SETTING`` limit. The limit
    also bounds the size of anything built from the rows.
    """
    max_rows = int(
        config_df.sparkSession.conf.get(CONFIG_ROWS_SETTING, str(MOST_CONFIG_ROWS))
    )
    rows = config_df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"a configuration table has more than {max_rows} rows; raise {CONFIG_ROWS_SETTING}"
        )
    return rows


def create_config_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a local relation from configuration rows, ignoring keys that are not in the schema."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def create_config_lookup(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Like ``create_config_df``, with a join hint: broadcast up to ``MAX_BROADCAST_BYTES``, otherwise sort-merge."""
    table = _to_arrow_table(rows, schema)
    return spark.createDataFrame(table).hint(
        "broadcast" if table.nbytes <= MAX_BROADCAST_BYTES else "merge"
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune dependent parts of the plan."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .limit(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
    )


def _get_provided_table(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    fields = StructType.fromDDL(SCHEMAS[name])
    return tables[name].select(
        *(col(field.name).cast(field.dataType) for field in fields)
    )


def _to_arrow_table(rows: Iterable[Mapping[str, Any]], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))
