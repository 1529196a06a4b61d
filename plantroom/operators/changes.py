"""Change data capture (CDC) policies that convert messages into change records or rejects.

A *change* is an entity row plus `VERSION`, which orders the changes for a key, and the `DELETED`
flag. Validation (`ChangePolicy.screen`) adds a `REJECT` column, which is null for valid messages
and otherwise holds the record to quarantine.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from plantroom.entities import Entity
from plantroom.operators import decode
from plantroom.operators.quality import (
    REJECT,
    get_valid_rows,
    null_fields_sql,
    reject_record_sql,
    with_typed_fields,
)
from plantroom.operators.rows import get_latest_per_key, union_all

VERSION = "_version"
VERSION_TYPE = "struct<lsn: bigint, msg_offset: bigint, msg_partition: int>"
DELETED = "_deleted"

BROKEN_JSON = "broken_json"
BAD_ENVELOPE = "bad_envelope"
MISSING_REQUIRED = "missing_required"
MALFORMED_VALUE = "malformed_value"

_POSITION_COLUMNS = ("msg_partition", "msg_offset")


class ChangePolicy(ABC):
    """Defines how CDC messages are validated, keyed and ordered."""

    @abstractmethod
    def screen(self, log: DataFrame, entity: Entity) -> DataFrame:
        """Validate each message independently; also supports streaming DataFrames."""

    @abstractmethod
    def key(self, entity: Entity) -> str:
        """Return the name of the merge key column."""

    @abstractmethod
    def row_schema(self, entity: Entity) -> StructType:
        """Return the schema of the entity's fields in a change record."""

    @abstractmethod
    def reject_schema(self, entity: Entity) -> StructType:
        """Return the schema of the `REJECT` struct."""

    def changes(self, log: DataFrame, entity: Entity) -> DataFrame:
        """Return the change records of all valid messages."""
        return get_valid_rows(self.screen(log, entity))


class ArrivalOrderPolicy(ChangePolicy):
    """Last-write-wins by arrival order, using complete row images only and never deleting rows.

    Only the row image is read, so this suits sources that send no LSN. Any null rejects an image,
    even in an optional field. Facts are typed and must be well-formed; dimensions remain strings.
    """

    def screen(self, log: DataFrame, entity: Entity) -> DataFrame:
        images = decode.images(log, entity, keep=_POSITION_COLUMNS)
        if entity.is_fact:
            parsed = with_typed_fields(images, entity)
            fields = ["typed.*"]
        else:
            parsed = images.selectExpr("*", "NULL AS malformed")
            fields = entity.columns
        return _with_rejection_reason(
            parsed, missing=null_fields_sql(entity.columns)
        ).selectExpr(
            *fields,
            _version(lsn="NULL"),
            f"false AS {DELETED}",
            reject_record_sql(
                "reason IS NOT NULL", [*entity.columns, "reason", "bad_fields"]
            ),
        )

    def key(self, entity: Entity) -> str:
        return entity.key

    def row_schema(self, entity: Entity) -> StructType:
        return entity.schema if entity.is_fact else entity.text_schema

    def reject_schema(self, entity: Entity) -> StructType:
        return entity.text_schema.add("reason", "string").add("bad_fields", "string")


class SourceOrderPolicy(ChangePolicy):
    """Last-write-wins by source log order, with deletes applied.

    This mirrors the source table: stale redeliveries have no effect, and optional fields may be
    null. Rows are matched on ``id``, since a delete may carry nothing else. Tombstones are skipped.
    Changes also include the source timestamp, ``ts_ms``.
    """

    def screen(self, log: DataFrame, entity: Entity) -> DataFrame:
        return self.judge(self.decoded(log, entity), entity)

    def decoded(self, log: DataFrame, entity: Entity) -> DataFrame:
        """Decode messages into the columns `judge` needs, with fields as unvalidated strings."""
        return decode.messages(log, entity, keep=[*_POSITION_COLUMNS, "msg_value"])

    def judge(self, decoded: DataFrame, entity: Entity) -> DataFrame:
        """Validate the messages returned by `decoded`."""
        is_delete = f"op = '{decode.DELETE}'"
        field_exprs = [
            f"IF({is_delete}, {'deleted_id' if name == 'id' else 'NULL'}, {name}) AS {name}"
            for name in entity.columns
        ]
        metadata_sql = f"* EXCEPT ({', '.join(entity.columns)})"
        messages = decoded.filter("msg_value IS NOT NULL").selectExpr(
            metadata_sql, *field_exprs
        )
        validated = _with_rejection_reason(
            with_typed_fields(messages, entity),
            missing=f"IF({is_delete}, {null_fields_sql(['id'])}, {null_fields_sql(entity.required)})",
            first={BROKEN_JSON: "NOT is_object", BAD_ENVELOPE: "NOT is_sound"},
        )
        raw_value = "make_valid_utf8(string(msg_value)) AS raw_value"
        return validated.selectExpr(
            "typed.*",
            "ts_ms",
            _version(lsn="lsn"),
            f"{is_delete} AS {DELETED}",
            reject_record_sql(
                "reason IS NOT NULL",
                [*_POSITION_COLUMNS, "reason", "bad_fields", raw_value],
            ),
        )

    def key(self, entity: Entity) -> str:
        return "id"

    def row_schema(self, entity: Entity) -> StructType:
        return entity.schema

    def reject_schema(self, entity: Entity) -> StructType:
        return StructType.fromDDL(
            "msg_partition int, msg_offset bigint, reason string, bad_fields string,"
            " raw_value string"
        )


ARRIVAL_ORDER = ArrivalOrderPolicy()
SOURCE_ORDER = SourceOrderPolicy()


def versioned_images(log: DataFrame, entity: Entity) -> DataFrame:
    """Return each message's row image and `VERSION`, without validation."""
    messages = decode.messages(log, entity, keep=_POSITION_COLUMNS)
    return messages.selectExpr(*entity.columns, _version(lsn="lsn"))


def as_inserts(df: DataFrame) -> DataFrame:
    """Convert immutable rows to inserts with a constant version, so replays are idempotent."""
    initial_version = f"CAST(struct(0, 0, 0) AS {VERSION_TYPE}) AS {VERSION}"
    return df.selectExpr("*", initial_version, f"false AS {DELETED}")


def deduplicate_changes(validated: DataFrame, key: str) -> DataFrame:
    """Keep the latest change per key and deduplicate rejects in a single shuffle."""
    return get_latest_per_key(validated, [key, REJECT], [VERSION])


def merge_changes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert ``changes``, which must be unique by key, into ``target``.

    A log covers a short period, so it mostly contains recent keys. Target rows outside its key
    range skip the join and its shuffle. The range is computed eagerly, so cache ``changes`` if it
    is expensive to recompute.
    """
    min_key, max_key = changes.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return target
    in_range = col(key).between(min_key, max_key)
    unchanged = target.filter(in_range).join(changes, key, "left_anti")
    return union_all(
        [target.filter(~in_range), unchanged, changes.select(*target.columns)]
    )


def get_current_rows(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change per key, dropping keys whose latest change is a delete."""
    return get_latest_per_key(changes, [key], [VERSION]).filter(~col(DELETED))


def get_latest_upserts(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest non-delete change per key."""
    return get_latest_per_key(changes.filter(~col(DELETED)), [key], [VERSION])


def _with_rejection_reason(
    df: DataFrame, missing: str, first: Mapping[str, str] | None = None
) -> DataFrame:
    """Add each message's rejection ``reason``, if any, and the ``bad_fields`` that caused it.

    ``first`` maps reasons to SQL conditions that take precedence over the field-level checks.
    """
    conditions = {
        **(first or {}),
        MISSING_REQUIRED: "missing IS NOT NULL",
        MALFORMED_VALUE: "malformed IS NOT NULL",
    }
    reason_cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in conditions.items()
    )
    field_cases = f"WHEN '{MISSING_REQUIRED}' THEN missing WHEN '{MALFORMED_VALUE}' THEN malformed"
    return (
        df.selectExpr("*", f"{missing} AS missing")
        .selectExpr("*", f"CASE {reason_cases} END AS reason")
        .selectExpr("*", f"CASE reason {field_cases} END AS bad_fields")
    )


def _version(lsn: str) -> str:
    return (
        f"CAST(struct({lsn}, msg_offset, msg_partition) AS {VERSION_TYPE}) AS {VERSION}"
    )
