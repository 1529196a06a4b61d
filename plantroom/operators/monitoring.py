"""Change log monitoring: volume, latency, message loss, field quality and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    explode,
    expr,
    find_in_set,
    lit,
    row_number,
    try_subtract,
    unix_millis,
    when,
)

from plantroom.entities import Entity
from plantroom.functions.clock import utc_hour
from plantroom.functions.measures import weighted_count_if
from plantroom.operators import decode
from plantroom.operators.quality import (
    empty_fields_sql,
    null_fields_sql,
    with_typed_fields,
)

OPERATION_COUNTS = {
    "snapshots": decode.SNAPSHOT,
    "inserts": decode.INSERT,
    "updates": decode.UPDATE,
    "deletes": decode.DELETE,
}


def ingest_metrics(log: DataFrame, entity: Entity) -> DataFrame:
    """Compute message counts by type, redeliveries and maximum capture delay per arrival hour.

    A message is a redelivery if its LSN appeared earlier in the same partition. Duplicates are
    pre-aggregated by hour before ranking, so even a large burst of them reduces to a few rows.
    """
    is_valid = col("is_sound")
    is_tombstone = col("msg_value").isNull()
    message_type = (
        when(is_valid, col("op"))
        .when(is_tombstone, "tombstones")
        .otherwise("unreadable")
    )
    delay_ms = try_subtract(unix_millis("msg_time"), "ts_ms")
    deliveries = (
        decode.messages(log, entity, keep=log.columns)
        .groupBy(
            "msg_partition",
            when(is_valid, col("lsn")).alias("lsn"),
            utc_hour("msg_time").alias("hour"),
            message_type.alias("kind"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max(when(is_valid, delay_ms)).alias("delay_ms"),
        )
    )
    arrival_window = Window.partitionBy("msg_partition", "lsn").orderBy("first_offset")
    original_count = (row_number().over(arrival_window) == 1).cast("int")
    duplicate_count = when(
        col("lsn").isNotNull(), col("messages") - original_count
    ).otherwise(0)
    message_types = {
        **OPERATION_COUNTS,
        "tombstones": "tombstones",
        "unreadable": "unreadable",
    }
    return (
        deliveries.withColumn("copies", duplicate_count)
        .groupBy("hour")
        .agg(
            F.sum("messages").alias("message_count"),
            *(
                weighted_count_if(col("kind") == value, "messages").alias(name)
                for name, value in message_types.items()
            ),
            F.sum("copies").alias("redelivered"),
            F.max("delay_ms").alias("max_delay_ms"),
        )
    )


def missing_offsets(log: DataFrame) -> DataFrame:
    """Count the offsets missing between the first and last message of each partition.

    Jobs continue past lost messages, so this is the only place the loss is reported. Gaps are
    expected in a compacted topic.
    """
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    message_count = count("*")
    return log.groupBy("msg_partition").agg(
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        message_count.alias("message_count"),
        (last_offset - first_offset - message_count + 1).alias("missing_offsets"),
        F.max("msg_time").alias("last_message_at"),
    )


def field_quality(log: DataFrame, entity: Entity) -> DataFrame:
    """Count the row images in which each field is null, empty, malformed or the only null field.

    Images are pre-aggregated by defect pattern, which has low cardinality.
    """
    images = decode.images(log, entity).filter(decode.has_image(entity))
    defect_patterns = (
        with_typed_fields(images, entity)
        .groupBy(
            expr(null_fields_sql(entity.columns)).alias("null"),
            expr(empty_fields_sql(entity.columns)).alias("empty"),
            "malformed",
        )
        .agg(count("*").alias("images"))
    )
    field = col("field_name")
    conditions = {
        defect: find_in_set(field, col(defect)) > 0
        for defect in ("null", "empty", "malformed")
    }
    conditions["sole_null"] = col("null") == field
    return (
        defect_patterns.withColumn("field_name", explode(lit(entity.columns)))
        .groupBy("field_name")
        .agg(
            F.sum("images").alias("image_count"),
            *(
                weighted_count_if(condition, "images").alias(f"{name}_count")
                for name, condition in conditions.items()
            ),
        )
    )


def schema_drift(log: DataFrame, entity: Entity) -> DataFrame:
    """Report ``unknown`` fields in the ``after`` image and declared fields ``missing`` from it.

    A field that is present with a null value does not count as missing.
    """
    expected_fields = lit(entity.columns)
    return (
        decode.with_field_names(log)
        .select(
            "msg_time",
            array_except("members", expected_fields).alias("unknown"),
            array_except(expected_fields, "members").alias("missing"),
        )
        .unpivot("msg_time", ["unknown", "missing"], "drift", "names")
        .withColumn("field_name", explode("names"))
        .groupBy("field_name", "drift")
        .agg(
            count("*").alias("message_count"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
