"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from plantroom.entities import CREATED_AT, DIMENSIONS, Entity


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_entities(
    entities: Iterable[Entity], get_df: Callable[[Entity], DataFrame]
) -> DataFrame:
    """Union one DataFrame per entity, adding a leading ``entity`` column."""
    return union_all(
        get_df(entity).select(lit(entity.name).alias("entity"), "*")
        for entity in entities
    )


def union_dimensions(get_df: Callable[[Entity], DataFrame]) -> DataFrame:
    """Apply `union_entities` to the four dimensions, keeping ``created_at`` as the last column."""
    unioned_df = union_entities(DIMENSIONS, get_df)
    return move_columns_first(unioned_df, *unioned_df.drop(CREATED_AT.name).columns)


def move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    """Move the given columns to the front."""
    return df.select(*columns, *(name for name in df.columns if name not in columns))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts highest by the ``order`` columns.

    Spark applies the rank limit within each task first, so a hot key shuffles only one row per
    task.
    """
    order_by = ", ".join(f"`{name}` DESC" for name in order)
    partition_by = ", ".join(f"`{name}`" for name in keys)
    rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    return df.selectExpr("*", f"{rank_expr} AS _rank").filter("_rank = 1").drop("_rank")


def with_column_evaluated_once(df: DataFrame, name: str, sql_expr: str) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    The optimizer inlines a regular column's expression into every filter that references it, which
    would parse a message once per field. Wrapping it in a generator prevents this.
    """
    computed_df = df.selectExpr("*", f"{sql_expr} AS _costly")
    return computed_df.selectExpr(
        "* EXCEPT (_costly)", f"explode(array(_costly)) AS {name}"
    )
