"""Spread skewed keys, such as one asset that sends a third of all rows, across multiple tasks.

A key is *skewed* if it has more than `HEAVY_ROWS` rows. Only the `MAX_HEAVY_KEYS` largest get
special handling, which keeps the key list bounded. Any remaining key holds less than one
ten-thousandth of the rows and takes the regular path, with the same result.

These functions count the keys eagerly, so materialize expensive inputs first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from plantroom.operators.rows import union_all
from plantroom.runtime.scratch import materialize

HEAVY_ROWS = 500_000
MAX_HEAVY_KEYS = 10_000
# Use several blocks per shuffle task so that hash partitioning distributes them evenly.
BLOCKS_PER_TASK = 4

BLOCK = "_block"

# An aggregate function that can also merge its own partial results, such as ``sum`` or ``max``.
AggregateFunction = Callable[[Column | str], Column]


def join_group_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    count_col: str,
    row_id: str = "id",
) -> DataFrame:
    """Join each row to its group's summary, in which ``count_col`` holds the group's row count.

    The summary is materialized eagerly so that the planner can broadcast it if it is small. In
    case it isn't, rows of skewed groups are salted by ``row_id`` and their summaries are
    replicated per salt. Rows without a summary are dropped.
    """
    materialized_df = materialize(summary)
    salt = pmod(xxhash64(row_id), coalesce("_parts", lit(1)))
    skewed_keys_df = broadcast(_find_skewed_keys(materialized_df, keys, count_col))
    salted_df = rows.join(skewed_keys_df, list(keys), "left").withColumn("_salt", salt)
    replicated_df = materialized_df.withColumn(
        "_salt", explode(sequence(lit(0), _parts(count_col) - 1))
    )
    return salted_df.drop("_parts").join(replicated_df, [*keys, "_salt"]).drop("_salt")


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows with potentially skewed join keys to a lookup table with few rows per key.

    Rows with skewed keys are salted by ``row_id``, and the matching lookup rows are replicated
    per salt. Null keys are salted like any other key and never match.
    """
    key_hash = xxhash64(*keys)
    key_counts_df = rows.groupBy(key_hash.alias("_key")).count()
    skewed_keys_df = broadcast(_find_skewed_keys(key_counts_df, ["_key"], "count"))
    num_salts = coalesce("_parts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_key", key_hash).join(skewed_keys_df, "_key", "left")
        return joined_df.withColumn("_salt", salt).drop("_key", "_parts")

    salted_df = add_salt(rows, pmod(xxhash64(row_id), num_salts))
    replicated_df = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def with_range_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a `BLOCK` column so that windows partitioned by key and block stay small.

    For skewed keys, it numbers consecutive ranges of ``order``; for other keys it is null. Range
    partitioning with a tie-breaker keeps blocks similar in size even if most rows tie. Blocks are
    materialized so that recomputation after an executor loss cannot change them.
    """
    skewed_keys_df = _find_skewed_keys(rows.groupBy(*keys).count(), keys, "count")
    splits_by_key_hash = dict(
        skewed_keys_df.select(xxhash64(*keys), "_parts").collect()
    )
    null_block_df = rows.withColumn(BLOCK, lit(None).cast("int"))
    if not splits_by_key_hash:
        return null_block_df
    is_skewed = xxhash64(*keys).isin(list(splits_by_key_hash))
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = min(
        sum(splits_by_key_hash.values()), BLOCKS_PER_TASK * shuffle_partitions
    )
    tie_breaker = xxhash64(*rows.columns)
    repartitioned_df = rows.filter(is_skewed).repartitionByRange(
        num_blocks, *keys, *order, tie_breaker
    )
    blocks_df = materialize(repartitioned_df.withColumn(BLOCK, spark_partition_id()))
    return null_block_df.filter(~is_skewed).unionByName(blocks_df)


def with_lead_columns(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add the ``lead`` of each of ``columns`` as ``next_<column>``; ``order`` must be unique.

    The first row of each block is copied into the previous block as a boundary row, so the window
    over an entire skewed key sorts only one row per block.
    """
    blocks_df = with_range_blocks(rows, keys, order)
    boundary_df = (
        blocks_df.filter(col(BLOCK).isNotNull())
        .groupBy(*keys, BLOCK)
        .agg(F.min(struct(*dict.fromkeys([*order, *columns]))).alias("first"))
        .withColumn(BLOCK, lag(BLOCK).over(Window.partitionBy(*keys).orderBy(BLOCK)))
        .filter(col(BLOCK).isNotNull())
        .select(*keys, BLOCK, "first.*")
    )
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    lead_cols = {f"next_{name}": lead(name).over(block_window) for name in columns}
    return _with_window_columns(blocks_df, boundary_df, lead_cols)


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_funcs: Mapping[str, AggregateFunction],
) -> DataFrame:
    """Replace each column in ``agg_funcs`` with its running aggregate per key.

    Each block gets one boundary row with the totals of all preceding blocks. That row's ``order``
    columns are null, so it sorts first.
    """
    blocks_df = with_range_blocks(rows, keys, order)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_df = (
        blocks_df.filter(col(BLOCK).isNotNull())
        .groupBy(*keys, BLOCK)
        .agg(*(func(name).alias(name) for name, func in agg_funcs.items()))
        .withColumns(
            {
                name: func(name).over(preceding_window)
                for name, func in agg_funcs.items()
            }
        )
    )
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_cols = {
        name: func(name).over(running_window) for name, func in agg_funcs.items()
    }
    return _with_window_columns(blocks_df, boundary_df, running_cols)


def _with_window_columns(
    blocks_df: DataFrame, boundary_df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Compute window ``columns`` with the boundary rows included, then drop those rows."""
    unioned_df = union_all([blocks_df, boundary_df.withColumn("_is_lent", lit(True))])
    return (
        unioned_df.withColumns(dict(columns))
        .filter("_is_lent IS NULL")
        .drop(BLOCK, "_is_lent")
    )


def _find_skewed_keys(
    key_counts_df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return the largest skewed keys, with the number of splits each needs in ``_parts``."""
    skewed_keys_df = key_counts_df.filter(col(count_col) > HEAVY_ROWS).orderBy(
        desc(count_col), *keys
    )
    return skewed_keys_df.limit(MAX_HEAVY_KEYS).select(*keys, _parts(count_col))


def _parts(count_col: str) -> Column:
    return greatest(ceil(col(count_col) / HEAVY_ROWS), lit(1)).alias("_parts")
