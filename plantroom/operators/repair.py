"""Repair quarantined messages produced by a misconfigured connector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    expr,
    length,
    lit,
    lpad,
    ltrim,
    replace,
    timestamp_add,
    translate,
    unbase64,
    when,
)
from pyspark.sql.types import DecimalType, TimestampType

from plantroom.entities import Entity
from plantroom.functions.wire import parse_wire_value
from plantroom.operators import decode
from plantroom.operators.changes import SOURCE_ORDER

_PADDED_BASE64 = (
    r"\A(?!\z)(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
)
_EPOCH_MILLISECONDS = r"\A[0-9]{1,13}\z"


def repair_messages(quarantined: DataFrame, entity: Entity) -> DataFrame:
    """Apply three repairs to the ``raw_value`` of quarantined messages and revalidate them.

    Envelopes nested under ``payload`` are unwrapped. Base64 decimals are decoded as big-endian
    two's-complement unscaled values. Numeric timestamps are parsed as epoch milliseconds. Messages
    that are still invalid keep their original text.
    """
    log = quarantined.select(
        "msg_partition", "msg_offset", expr("binary(raw_value) msg_value")
    )
    unwrapped = decode.unwrap_payload(log.withColumn("original", col("msg_value")))
    messages = decode.messages(
        unwrapped, entity, keep=["msg_partition", "msg_offset", "original"]
    )
    repairs = {"msg_value": col("original")}
    for field in entity.fields:
        if isinstance(field.type, DecimalType):
            repairs[field.name] = _decode_base64_decimal(field.name, field.type)
        elif isinstance(field.type, TimestampType):
            repairs[field.name] = _format_epoch_millis(field.name)
    return SOURCE_ORDER.judge(messages.withColumns(repairs), entity)


def _decode_base64_decimal(name: str, decimal_type: DecimalType) -> Column:
    hex_digits = F.hex(unbase64(name))
    is_negative = hex_digits.rlike(r"\A[89A-F]")
    inverted = translate(hex_digits, "0123456789ABCDEF", "FEDCBA9876543210")
    significant = ltrim(when(is_negative, inverted).otherwise(hex_digits), lit("0"))
    unsigned = conv(lpad(significant, 15, "0"), 16, 10).cast("long")
    unscaled = when(is_negative, -unsigned - 1).otherwise(unsigned)
    is_encoded = parse_wire_value(name, decimal_type).isNull() & col(name).rlike(
        _PADDED_BASE64
    )
    decoded = when(
        length(significant) <= 15, concat(unscaled, lit(f"e-{decimal_type.scale}"))
    )
    return coalesce(when(is_encoded, decoded), name)


def _format_epoch_millis(name: str) -> Column:
    epoch = expr("TIMESTAMP_NTZ'1970-01-01'")
    timestamp = timestamp_add("MILLISECOND", col(name).cast("long"), epoch)
    iso_string = concat(replace(timestamp.cast("string"), lit(" "), lit("T")), lit("Z"))
    return when(col(name).rlike(_EPOCH_MILLISECONDS), iso_string).otherwise(col(name))
