"""Data quality checks for raw string rows: duplicates, missing fields and malformed values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from plantroom.entities import Entity
from plantroom.functions.wire import parse_wire_value_sql
from plantroom.operators.rows import with_column_evaluated_once

# Column added by validation: null for a valid row, otherwise the row's quarantine record.
REJECT = "_reject"


def null_fields_sql(columns: Iterable[str]) -> str:
    """Build SQL for the sorted, comma-separated names of the null ``columns`` (null if none)."""
    return _matching_names_sql({name: f"`{name}` IS NULL" for name in columns})


def empty_fields_sql(columns: Iterable[str]) -> str:
    """Like `null_fields_sql`, but for columns that contain the empty string."""
    return _matching_names_sql({name: f"`{name}` = ''" for name in columns})


def _matching_names_sql(conditions: Mapping[str, str]) -> str:
    names_sql = ", ".join(
        f"IF({conditions[name]}, '{name}', NULL)" for name in sorted(conditions)
    )
    return f"IF({' OR '.join(conditions.values())}, concat_ws(',', {names_sql}), NULL)"


def split_by_completeness(
    df: DataFrame,
    required_cols: Sequence[str] | None = None,
    max_cols: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split rows into complete and incomplete (a required column is null), and deduplicate both.

    ``max_cols`` are excluded from the deduplication key and take their maximum across duplicates.
    All other columns are required by default. Incomplete rows list their missing columns in
    ``bad_fields``. Rows are split before deduplication, so each is shuffled only once.
    """
    key_cols = df.drop(*max_cols).columns

    def deduplicate(subset: DataFrame) -> DataFrame:
        max_exprs = [F.max(name).alias(name) for name in max_cols]
        return (
            subset.groupBy(*key_cols).agg(*max_exprs)
            if max_exprs
            else subset.distinct()
        )

    required_cols = list(required_cols or key_cols)
    is_incomplete = " OR ".join(f"`{name}` IS NULL" for name in required_cols)
    complete = df.filter(f"NOT ({is_incomplete})")
    incomplete = df.filter(is_incomplete)
    flagged = deduplicate(incomplete).selectExpr(
        "*", f"{null_fields_sql(required_cols)} AS bad_fields"
    )
    return deduplicate(complete), flagged


def with_typed_fields(images: DataFrame, entity: Entity) -> DataFrame:
    """Add ``typed``, a struct of parsed fields, and ``malformed``, the fields that failed to parse.

    ``malformed`` uses the `null_fields_sql` format and excludes fields that were already null.
    """
    parse_exprs = (
        f"{parse_wire_value_sql(field.name, field.type)} AS {field.name}"
        for field in entity.fields
    )
    failure_conditions = {
        field.name: f"({field.name} IS NOT NULL AND typed.{field.name} IS NULL)"
        for field in entity.fields
        if field.type != StringType()
    }
    typed = with_column_evaluated_once(
        images, "typed", f"struct({', '.join(parse_exprs)})"
    )
    return typed.selectExpr(
        "*", f"{_matching_names_sql(failure_conditions)} AS malformed"
    )


def validate_types(
    images: DataFrame, entity: Entity, columns: Iterable[str]
) -> DataFrame:
    """Return the parsed ``columns`` of each row image, setting `REJECT` if any field is malformed.

    The reject record holds the full unparsed image and lists those fields in ``bad_fields``.
    """
    return with_typed_fields(images, entity).selectExpr(
        *(f"typed.{name}" for name in columns),
        reject_record_sql(
            "malformed IS NOT NULL", [*entity.columns, "malformed AS bad_fields"]
        ),
    )


def reject_record_sql(condition: str, field_exprs: Iterable[str]) -> str:
    """Build SQL for the `REJECT` column from the quarantine record's field expressions."""
    return f"IF({condition}, struct({', '.join(field_exprs)}), NULL) AS {REJECT}"


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(f"{REJECT} IS NULL").drop(REJECT)


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the quarantine records of the rows that failed validation."""
    return validated.filter(f"{REJECT} IS NOT NULL").selectExpr(f"{REJECT}.*")
