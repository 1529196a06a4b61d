"""Decode change data capture (CDC) messages.

A message is a JSON object with the row ``before`` and ``after`` a change, the operation ``op``,
the log sequence number ``source.lsn``, and the timestamp ``ts_ms``. Its *row image* is the
entity's fields from ``after``, as strings. A message with a null value is a *tombstone*.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.types import LongType

from plantroom.entities import Entity
from plantroom.functions.wire import JSON_NUMBER, parse_wire_value_sql
from plantroom.operators.rows import with_column_evaluated_once

# The values of ``op``.
SNAPSHOT = "r"
INSERT = "c"
UPDATE = "u"
DELETE = "d"
OPERATIONS = (SNAPSHOT, INSERT, UPDATE, DELETE)

_MESSAGE_TEXT_SQL = "try_validate_utf8(string(msg_value))"
_ENVELOPE_FIELDS = ("source.lsn", "op", "ts_ms", "before.id")

# Producers cannot predict this token, so a message cannot spoof the JSON wrapper's end marker.
_RANDOM_TOKEN = secrets.token_hex(10)

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'error'
)"""
# A quote directly after a word character can only close a string, and a following colon makes
# that string a field name. The pattern therefore never matches inside a string value.
_NUMERIC_FIELD_PATTERN = rf'"(?<=\w")(\s*:\s*)({JSON_NUMBER})(?=\s*[,}}])'


def images(log: DataFrame, entity: Entity, keep: Sequence[str] = ()) -> DataFrame:
    """Return each message's row image, followed by the log columns in ``keep``.

    Deletes, tombstones and unparseable messages have an all-null image.
    """
    return _with_parsed_fields(log, entity, envelope=False).selectExpr(
        *_image_columns(entity), *keep
    )


def has_image(entity: Entity) -> Column:
    """Return whether a row of `images` has at least one non-null entity field."""
    return expr(f"coalesce({', '.join(entity.columns)}) IS NOT NULL")


def messages(log: DataFrame, entity: Entity, keep: Sequence[str] = ()) -> DataFrame:
    """Return `images` plus the envelope columns ``op``, ``lsn``, ``ts_ms`` and ``deleted_id``.

    ``is_object`` is true if the value is exactly one valid JSON object. ``is_sound`` is true if it
    has a known operation and an integer LSN and timestamp.
    """
    envelope_start = len(entity.fields)
    lsn, op, ts_ms, before_id = (
        f"get(_parts, {envelope_start + n})" for n in range(len(_ENVELOPE_FIELDS))
    )
    is_valid_envelope = (
        f"(op IN {OPERATIONS} AND lsn IS NOT NULL AND ts_ms IS NOT NULL) IS TRUE"
    )
    envelopes = _with_parsed_fields(log, entity, envelope=True).selectExpr(
        *_image_columns(entity),
        *keep,
        f"{op} AS op",
        f"{parse_wire_value_sql(lsn, LongType())} AS lsn",
        f"{parse_wire_value_sql(ts_ms, LongType())} AS ts_ms",
        f"IF({op} = '{DELETE}', {before_id}, NULL) AS deleted_id",
        "_parts IS NOT NULL AS is_object",
    )
    return envelopes.selectExpr("*", f"{is_valid_envelope} AS is_sound")


def with_field_names(log: DataFrame) -> DataFrame:
    """Add a ``members`` column listing the field names in each message's ``after`` object."""
    field_names_sql = _parse_json_sql(
        "after map<string, string>", "map_keys(body.after)"
    )
    return with_column_evaluated_once(log, "members", field_names_sql)


def unwrap_payload(log: DataFrame) -> DataFrame:
    """Replace each message value that has a ``payload`` object and no ``op`` with that payload.

    Numeric fields in the payload are quoted, which does not affect the decoded image or envelope.
    """
    extract_sql = (
        "IF(body.op IS NULL AND startswith(body.payload, '{'), body.payload, NULL)"
    )
    is_object = _parse_json_sql("payload struct<op string>", "body.payload IS NOT NULL")
    payload_sql = f"IF({is_object}, binary({_parse_json_sql('payload string, op string', extract_sql)}), NULL)"
    log_with_payload = with_column_evaluated_once(log, "_payload", payload_sql)
    return log_with_payload.withColumn(
        "msg_value", coalesce("_payload", "msg_value")
    ).drop("_payload")


def _with_parsed_fields(log: DataFrame, entity: Entity, envelope: bool) -> DataFrame:
    """Add a ``_parts`` array of entity fields, then `_ENVELOPE_FIELDS` if ``envelope`` is true.

    The array is null for unparseable messages.
    """
    paths = [f"after.{name}" for name in entity.columns]
    fields_ddl = f"after {entity.text_schema.simpleString()}"
    if envelope:
        paths += _ENVELOPE_FIELDS
        fields_ddl += ", before struct<id string>, source struct<lsn string>, op string, ts_ms string"
    values = ", ".join(f"body.{path}" for path in paths)
    return with_column_evaluated_once(
        log, "_parts", _parse_json_sql(fields_ddl, f"array({values})")
    )


def _image_columns(entity: Entity) -> list[str]:
    return [
        f"get(_parts, {index}) AS {name}" for index, name in enumerate(entity.columns)
    ]


def _parse_json_sql(fields_ddl: str, result_sql: str) -> str:
    """Build SQL that parses a message as ``body`` and evaluates ``result_sql`` on it.

    ``body`` has the schema ``fields_ddl``. The result is null unless the message is exactly one
    JSON object.

    This works around two behaviors of Spark's JSON parser. It reformats numbers (21.50 becomes
    21.5), so they are quoted first. It also ignores content after the first value, so the text is
    wrapped in an object with random field names. The wrapper parses completely, with its end marker
    directly after the first value, only if there is no trailing content.

    The parser reports both syntax errors and type mismatches as corrupt records. To distinguish
    them, only corrupt records are parsed a second time, ignoring their fields.
    """
    content_field = f"content_{_RANDOM_TOKEN}"
    end_marker = f"end_{_RANDOM_TOKEN}"
    quoted_json = f"""regexp_replace({_MESSAGE_TEXT_SQL}, r'{_NUMERIC_FIELD_PATTERN}', '"$1"$2"')"""
    wrapped_json = f"""concat('{{"{content_field}":[', {quoted_json}, ',{{"{end_marker}":true}}],"{end_marker}":true}}')"""

    def from_json_sql(*field_definitions: str) -> str:
        schema = ", ".join([*field_definitions, f"{end_marker} boolean, error string"])
        return f"from_json({wrapped_json}, '{schema}', {_STRICT_JSON_OPTIONS})"

    values = f"frame.{content_field}"
    is_valid = (
        f"IF(frame.error IS NULL, frame.{end_marker}, {from_json_sql()}.{end_marker})"
    )
    is_single_object = f"get({values}, 0) IS NOT NULL AND get({values}, 1).{end_marker}"
    return f"""transform(
        array({from_json_sql(f"{content_field} array<struct<{fields_ddl}, {end_marker} boolean>>")}),
        frame -> CASE WHEN {is_valid} AND {is_single_object}
                      THEN transform(slice({values}, 1, 1), body -> {result_sql})[0] END
    )[0]"""
