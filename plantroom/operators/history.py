"""SCD Type 2 history and point-in-time lookups from changes ordered by `SourceOrderPolicy`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, struct, timestamp_millis, when

from plantroom.operators.changes import DELETED, VERSION
from plantroom.operators.joins import join_asof_max
from plantroom.operators.rows import get_latest_per_key
from plantroom.operators.skew import with_lead_columns, with_running_totals
from plantroom.runtime.scratch import materialize


def build_version_history(changes: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the numbered versions of each ``id``, each valid until the next change or delete.

    Redelivered changes are deduplicated, keeping the first delivery.
    """
    deliveries = changes.select(
        "id",
        col(f"{VERSION}.lsn"),
        _descending_version_key().alias("earliness"),
        timestamp_millis("ts_ms").alias("valid_from"),
        (~col(DELETED)).cast("int").alias("version_no"),
        DELETED,
        *attributes,
    )
    deduplicated = materialize(
        get_latest_per_key(deliveries, ["id", "lsn"], ["earliness"]).drop("earliness")
    )
    numbered = with_running_totals(deduplicated, ["id"], ["lsn"], {"version_no": F.sum})
    return (
        with_lead_columns(numbered, ["id"], ["lsn"], ["valid_from"])
        .filter(~col(DELETED))
        .withColumnRenamed("next_valid_from", "valid_to")
        .select(
            "id", col("version_no").cast("int"), *attributes, "valid_from", "valid_to"
        )
        .withColumn("is_current", col("valid_to").isNull())
    )


def with_version_at_event_time(
    facts: DataFrame, changes: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Enrich each fact with the dimension attributes for its ``key`` as of its ``timestamp``.

    The attributes are null if the dimension row did not exist yet or had already been deleted.
    """
    versions = materialize(
        changes.select("id", key, "ts_ms", VERSION, DELETED, *attributes)
    )
    candidates = _writes_with_deletion_time(versions).select(
        key,
        timestamp_millis("ts_ms").alias("timestamp"),
        struct(VERSION, "deleted_at", *attributes).alias("state"),
    )
    matched = join_asof_max(
        materialize(facts),
        materialize(candidates),
        key,
        position="timestamp",
        value="state",
    )
    is_deleted = col("state.deleted_at") <= col("timestamp")
    return matched.withColumn(
        "state", when(is_deleted, None).otherwise(col("state"))
    ).select(*facts.columns, *(f"state.{name}" for name in attributes))


def _writes_with_deletion_time(changes: DataFrame) -> DataFrame:
    """Return upserts with ``deleted_at``, the earliest time of any newer delete of the same id."""
    with_sort_key = changes.withColumn("age", _descending_version_key())
    deletes = with_sort_key.filter(DELETED).withColumn("minus_ts_ms", -col("ts_ms"))
    matched = join_asof_max(
        with_sort_key.filter(~col(DELETED)), deletes, "id", "age", "minus_ts_ms"
    )
    return matched.withColumn("deleted_at", timestamp_millis(-col("minus_ts_ms")))


def _descending_version_key() -> Column:
    """Return a sort key that orders changes by descending version."""
    version_fields = ("lsn", "msg_offset", "msg_partition")
    return struct(
        *(bitwise_not(f"{VERSION}.{name}").alias(name) for name in version_fields)
    )
