"""Log shipping jobs and reports on the shipped events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    count_distinct,
    get,
    instr,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    reverse,
    size,
    struct,
    substr,
    substring_index,
    try_element_at,
    zeroifnull,
)

from watchtally.functions.json_text import parse_json_object
from watchtally.functions.once import with_column_no_pushdown
from watchtally.functions.times import HOUR, utc_period_start
from watchtally.operators.joins import enrich, union_by_name
from watchtally.plans.logs.events import (
    INDEX_PARTITION_COLUMNS,
    container_id,
    has_fields,
    index_documents,
    line_field,
    read_inputs,
    with_inputs,
)
from watchtally.sinks.connectors import Connector
from watchtally.sinks.folders import resolve_output_dir
from watchtally.sinks.tables import append_to_table
from watchtally.sources.tables import TableSource, create_config_df, read_table

# Maps the keys in key=value service log lines to output column names.
SERVICE_KEYS = {
    "mynode": "node",
    "podName": "pod_name",
    "namespace": "namespace",
    "podIp": "pod_ip",
    "serviceAccountName": "service_account",
}


def current_workloads(containers: DataFrame) -> DataFrame:
    """Return one row per ``container_id``, with its latest metadata in the ``workload`` struct."""
    workload = struct(
        "namespace",
        "pod_name",
        "pod_ip",
        col("node").alias("pod_node"),
        "image",
        try_element_at(parse_json_object("labels"), lit("app")).alias("app"),
    )
    return containers.groupBy("container_id").agg(
        max_by(workload, "resource_version").alias("workload")
    )


def log_ship_tag_enrich(
    spark: SparkSession, data: TableSource, out_dir: str | None = None
) -> DataFrame:
    """Combine all log inputs into one event feed, tagged by path and enriched with workload metadata.

    The metadata is written to ``shipped_events`` as a struct and flattened in the returned DataFrame.
    """
    events = with_inputs(read_table(spark, data, "log_lines"), read_inputs(spark, data))
    workloads = current_workloads(read_table(spark, data, "pod_containers"))
    columns = ["event_id", "input_id", "tags", "ts", "message", "container_id"]
    keyed_events = events.withColumn("container_id", container_id(col("file_path")))
    enriched = enrich(keyed_events, workloads, "container_id").select(
        *columns, "workload"
    )
    return append_to_table(
        f"{resolve_output_dir(spark, out_dir)}/shipped_events", enriched
    ).select(*columns, "workload.*")


def log_index_daily(
    spark: SparkSession,
    data: TableSource,
    out_dir: str | None = None,
    forward_to: Connector | None = None,
) -> DataFrame:
    """Parse container log lines and append every event to its daily index partition."""
    events = with_inputs(read_table(spark, data, "log_lines"), read_inputs(spark, data))
    written = append_to_table(
        f"{resolve_output_dir(spark, out_dir)}/indexes",
        index_documents(events),
        INDEX_PARTITION_COLUMNS,
    )
    if forward_to:
        forward_to.append(written.drop("output"))
    return written.drop("output", "ts", "tags")


def log_input_coverage(
    spark: SparkSession, data: TableSource, out_dir: str | None = None
) -> DataFrame:
    """Count lines, files and parse failures per input.

    Inputs with no lines report zeros, and unmatched lines are counted under a null ``input_id``.
    Lines that fail to parse are written in full to the ``unparsed_lines`` table.
    """
    lines = read_table(spark, data, "log_lines")
    inputs = read_inputs(spark, data)
    container_inputs = [source for source in inputs if source.marked]
    unparsed = with_inputs(
        lines.where(~has_fields(col("message"))), container_inputs
    ).drop("marked")
    failures = append_to_table(
        f"{resolve_output_dir(spark, out_dir)}/unparsed_lines", unparsed
    ).select("input_id", "event_id")

    file_line_counts = lines.groupBy("node", "file_path").agg(
        count("*").alias("n_lines")
    )
    tagged_counts = with_inputs(file_line_counts, inputs, keep_unclaimed=True).select(
        "input_id", "n_lines"
    )
    input_ids = [None, *(source.input_id for source in inputs)]
    all_inputs = create_config_df(
        spark, ({"input_id": input_id} for input_id in input_ids), "input_id bigint"
    )
    return (
        union_by_name([tagged_counts, failures, all_inputs])
        .groupBy("input_id")
        .agg(
            zeroifnull(F.sum("n_lines")).alias("n_lines"),
            count("n_lines").alias("n_files"),
            count("event_id").alias("n_unparsed"),
            F.min("event_id").alias("first_unparsed"),
        )
    )


def log_levels_by_workload(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count structured container log lines by hour, namespace, app and level, and compute each level's share."""
    level = lower(line_field(col("message"), "log_level"))
    # Pre-aggregate to reduce the join input to one row per container, hour and level.
    container_counts = (
        with_column_no_pushdown(
            read_table(spark, data, "log_lines"), "log_level", level
        )
        .where(col("log_level") != "")
        .groupBy(
            utc_period_start("ts", HOUR).alias("hour_start"), "file_path", "log_level"
        )
        .count()
        .withColumn("container_id", container_id(col("file_path")))
        .where(col("container_id").isNotNull())
    )
    workloads = current_workloads(read_table(spark, data, "pod_containers"))
    group_keys = ["hour_start", "namespace", "app"]
    return (
        container_counts.join(
            workloads.select("container_id", "workload.*"), "container_id", "left"
        )
        .groupBy(*group_keys, "log_level")
        .agg(
            F.sum("count").alias("n_lines"),
            count_distinct("container_id").alias("n_containers"),
        )
        .withColumn(
            "share",
            col("n_lines") / F.sum("n_lines").over(Window.partitionBy(*group_keys)),
        )
    )


def log_key_value_parse(spark: SparkSession, data: TableSource) -> DataFrame:
    """Parse service log lines (a date, then ``key=value`` pairs) into columns. Duplicate keys use the last value."""
    start_marker = " mynode="
    lines = read_table(spark, data, "log_lines").where(
        col("message").contains(start_marker)
    )
    pairs_text = substr("message", instr("message", start_marker))
    pair_pattern = lit(" ([^ =]++)=([^ ]*+)")
    reversed_pairs = lines.select(
        "event_id",
        substring_index("message", start_marker, 1).alias("date_text"),
        reverse(regexp_extract_all(pairs_text, pair_pattern, 1)).alias("keys"),
        reverse(regexp_extract_all(pairs_text, pair_pattern, 2)).alias("values"),
    )
    service_columns = [
        get("values", array_position("keys", key).cast("int") - 1).alias(column)
        for key, column in SERVICE_KEYS.items()
    ]
    return reversed_pairs.select(
        "event_id",
        "date_text",
        *service_columns,
        size(array_distinct("keys")).alias("n_keys"),
    )
