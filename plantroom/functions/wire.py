"""Strict parsing of message strings into typed values.

Spark's casts are lenient: they trim whitespace, drop extra decimals and read ``19723`` as a year.
These parsers accept only the source's wire format for each type and return null for anything else.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    StringType,
    TimestampType,
)

JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"

_INTEGER_PATTERN = r"-?\d+"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)"
_MIN_EPOCH_DAY = (date.min - date(1970, 1, 1)).days
_MAX_EPOCH_DAY = (date.max - date(1970, 1, 1)).days


def parse_wire_value(column: str, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``, returning null for null or malformed values."""
    return expr(parse_wire_value_sql(column, data_type))


def parse_wire_value_sql(column: str, data_type: DataType) -> str:
    """Build the SQL expression for `parse_wire_value`."""
    match data_type:
        case StringType():
            return column
        case IntegralType():
            return _cast_if_sql(
                _full_match_sql(column, _INTEGER_PATTERN), column, data_type
            )
        case TimestampType():
            return _cast_if_sql(
                _full_match_sql(column, _TIMESTAMP_PATTERN), column, data_type
            )
        case DateType():
            return _epoch_day_to_date_sql(column)
        case DecimalType():
            return _exact_decimal_sql(column, data_type)
    raise TypeError(f"{data_type.simpleString()} has no wire form")


def _full_match_sql(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'\A{pattern}\z'"


def _cast_if_sql(condition: str, column: str, data_type: DataType) -> str:
    return f"IF({condition}, try_cast({column} AS {data_type.simpleString()}), NULL)"


def _epoch_day_to_date_sql(column: str) -> str:
    in_date_range = (
        f"try_cast({column} AS INT) BETWEEN {_MIN_EPOCH_DAY} AND {_MAX_EPOCH_DAY}"
    )
    days = _cast_if_sql(
        f"{_full_match_sql(column, _INTEGER_PATTERN)} AND {in_date_range}",
        column,
        IntegerType(),
    )
    return f"date_from_unix_date({days})"


def _exact_decimal_sql(column: str, data_type: DecimalType) -> str:
    """Build SQL for a lossless decimal cast: at scale 2, accept 2.150e1 but not 2.151.

    A regex validates plain numbers. For the rare values in scientific notation, a lambda counts the
    decimal places after applying the exponent. Using a lambda keeps this check out of the generated
    code, which would otherwise grow too large for the JVM to compile.
    """
    plain_pattern = rf"-?(?:0|[1-9]\d*)(?:\.\d{{1,{data_type.scale}}}0*)?"
    digits = rf"trim(TRAILING '0' FROM regexp_replace({column}, r'[eE].*|[-.]', ''))"
    point_position = rf"""length(regexp_extract({column}, r'\d+', 0))
        + try_cast(regexp_extract({column}, '[eE](.+)', 1) AS DOUBLE)"""
    fits_scale = f"exists(array({digits}), d -> d = '' OR length(d) <= {point_position} + {data_type.scale})"
    is_exact = f"{_full_match_sql(column, plain_pattern)} OR ({_full_match_sql(column, JSON_NUMBER)} AND {fits_scale})"
    return _cast_if_sql(is_exact, column, data_type)
