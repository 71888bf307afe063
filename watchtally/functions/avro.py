"""Decode Avro binary strings: a zigzag varint length prefix followed by that many UTF-8 bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    conv,
    get,
    is_valid_utf8,
    lit,
    nullif,
    regexp_extract,
    sequence,
    struct,
    substring,
    transform,
    try_add,
    when,
)

_MAX_VARINT_BYTES = 10


def leading_varint(data: Column) -> Column:
    """Return the base-128 varint at the start of ``data`` as a hex string, or null if it is truncated."""
    prefix_hex = F.hex(substring(data, 1, _MAX_VARINT_BYTES))
    return nullif(regexp_extract(prefix_hex, r"\A(?:[89A-F].)*+[0-7].", 0), lit(""))


def decode_leading_string(data: Column, varint: Column) -> Column:
    """Decode the first string into a struct of its ``text`` and the remaining bytes (``rest``), or null if invalid.

    ``varint`` must be ``leading_varint(data)``.
    """
    varint_size = (F.length(varint) / 2).cast("int")
    zigzag = aggregate(
        sequence(varint_size, lit(1)),
        lit(0.0),
        lambda acc, pos: acc * 128
        + conv(varint.substr(2 * pos - 1, lit(2)), 16, 10).cast("int") % 128,
    )

    def extract_string(encoded_length: Column) -> Column:
        length = (encoded_length / 2).try_cast("int")
        is_valid_length = (encoded_length % 2 == 0) & (
            length <= F.length(data) - varint_size
        )
        text = data.substr(varint_size + 1, length).cast("string")
        rest = data.substr(try_add(varint_size + 1, length), F.length(data))
        return when(
            is_valid_length & is_valid_utf8(text),
            struct(text.alias("text"), rest.alias("rest")),
        )

    return get(transform(array(zigzag), extract_string), 0)
