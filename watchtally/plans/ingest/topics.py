"""Read a message topic with support for schema evolution."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from watchtally.functions.avro import leading_varint, decode_leading_string
from watchtally.functions.logic import any_of
from watchtally.sources.tables import TableSource, read_table

RecordSchemas = Mapping[int, Sequence[str]]

# String fields of a note record in serialization order, keyed by schema version.
NOTE_SCHEMAS: RecordSchemas = {0: ("sender", "body", "route"), 1: ("sender", "body")}


def latest_fields(schemas: RecordSchemas) -> Sequence[str]:
    """Return the latest schema's fields. Raise ``ValueError`` unless it is backward compatible with all versions."""
    latest = schemas[max(schemas)]
    for version, fields in schemas.items():
        if missing := [name for name in latest if name not in fields]:
            raise ValueError(
                f"the latest schema cannot read version {version}, which lacks {', '.join(missing)}"
            )
    return latest


def decode_records(messages: DataFrame, schemas: RecordSchemas) -> DataFrame:
    """Replace ``payload`` with a ``decoded`` flag and the latest schema's fields.

    A payload is decoded only if it contains exactly the fields of its ``schema_version``; otherwise the fields are null.
    """
    reader_fields = latest_fields(schemas)
    df, remaining_bytes = messages, col("payload")
    for position in range(max(map(len, schemas.values()))):
        df = df.withColumn("varint", leading_varint(remaining_bytes))
        df = df.withColumn(
            f"field_{position}", decode_leading_string(remaining_bytes, col("varint"))
        )
        remaining_bytes = col(f"field_{position}.rest")

    matches_schema = {
        version: (col("schema_version") == version)
        & (length(f"field_{len(fields) - 1}.rest") == 0)
        for version, fields in schemas.items()
    }
    field_columns = [
        coalesce(
            *(
                when(matches_schema[version], col(f"field_{fields.index(name)}.text"))
                for version, fields in schemas.items()
            )
        ).alias(name)
        for name in reader_fields
    ]
    is_decoded = any_of(matches_schema.values()).eqNullSafe(True).alias("decoded")
    return df.select(*messages.drop("payload").columns, is_decoded, *field_columns)


def topic_latest_schema_read(
    spark: SparkSession, data: TableSource, schemas: RecordSchemas = NOTE_SCHEMAS
) -> DataFrame:
    """Deduplicate messages and decode them to the latest schema. Undecodable messages are flagged, not dropped."""
    messages = read_table(spark, data, "topic_messages")
    return decode_records(
        messages.select("message_id", "topic", "schema_version", "payload").distinct(),
        schemas,
    )
