"""Status messages that notify downstream systems when a payroll run completes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json, when

from watchtally.plans.payroll.sheets import SHEET_COLUMNS
from watchtally.plans.payroll.timesheets import LINE_INDEX, RESULT_INDEX
from watchtally.sinks.connectors import Connector
from watchtally.sinks.folders import materialize, resolve_output_dir
from watchtally.sinks.tables import append_to_table
from watchtally.sources.tables import TableSource, read_table
from watchtally.sources.workbooks import decode_workbooks

DEFAULT_OBJECT = "input.xlsx"
# Values that mean no file was specified: an empty string or the launcher's unresolved placeholder.
UNSET_NAMES = ("", "${EXCEL_FILE_URL}")

# The topic, key and static fields that consumers of the status message expect.
STATUS_TOPIC = "excel_result"
STATUS_KEY = "result"
STATUS_FIELDS = {
    "status": "success",
    "sparkapplication_file": "sample.yaml",
    "mainapplication_file": "sample.py",
    "input_bucket_name": "bigdata",
    "input_object_type": "excel",
    "elasticsearch_data_index": LINE_INDEX,
    "elasticsearch_result_index": RESULT_INDEX,
}


def resolve_object_name(requested_name: str | None) -> str:
    return (
        DEFAULT_OBJECT
        if requested_name is None or requested_name in UNSET_NAMES
        else requested_name
    )


def status_message(fields: Mapping[str, str] = STATUS_FIELDS) -> Column:
    """Build the JSON payload that reports a successful run for ``object_name``."""
    literal_cols = [lit(value).alias(name) for name, value in fields.items()]
    return to_json(struct(*literal_cols, col("object_name").alias("input_object_name")))


def publish_status(
    runs: DataFrame, message: Column, out_dir: str, forward_to: Connector | None = None
) -> None:
    """Append one ``key``/``value`` message per run to the topic directory and, if set, to ``forward_to``."""
    messages = runs.select(lit(STATUS_KEY).alias("key"), message.alias("value"))
    written = append_to_table(f"{out_dir}/topics/{STATUS_TOPIC}", messages)
    if forward_to:
        forward_to.append(written.withColumn("topic", lit(STATUS_TOPIC)))


def payroll_status_messages(
    spark: SparkSession,
    data: TableSource,
    out_dir: str | None = None,
    forward_to: Connector | None = None,
) -> DataFrame:
    """Resolve each requested run's workbook and publish one status message per successful run.

    Failed runs publish no message and are written to the ``failed_runs`` table with the failure reason.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    requested_name = col("file_param")
    object_name = when(~requested_name.isin(*UNSET_NAMES), requested_name).otherwise(
        DEFAULT_OBJECT
    )
    runs = read_table(spark, data, "payroll_runs").select(
        "run_id", object_name.alias("object_name")
    )

    # Decode each object only once, even if multiple runs request it.
    objects = read_table(spark, data, "bucket_objects")
    requested_objects = objects.join(
        runs.select("object_name").distinct(), "object_name", "left_semi"
    )
    decoded = decode_workbooks(
        requested_objects, columns=SHEET_COLUMNS, with_rows=False
    )
    validation_results = decoded.select(
        "object_name", "problem", lit(True).alias("found")
    )
    failure_reason = when(col("found"), col("problem")).otherwise("no such object")
    run_results = materialize(
        runs.join(validation_results, "object_name", "left").select(
            "run_id", "object_name", failure_reason.alias("problem")
        )
    )

    succeeded = col("problem").isNull()
    append_to_table(f"{out_dir}/failed_runs", run_results.where(~succeeded))
    publish_status(run_results.where(succeeded), status_message(), out_dir, forward_to)
    return run_results.select(
        "run_id",
        "object_name",
        succeeded.alias("succeeded"),
        when(succeeded, STATUS_TOPIC).alias("topic"),
        when(succeeded, STATUS_KEY).alias("message_key"),
        when(succeeded, status_message()).alias("message_value"),
    )
