"""Count items in texts, such as words, and sum per-item values for each document.

The lookup table of values can be any size. Its most frequent items, up to a limit, are broadcast
and looked up map-side. Only the remaining items go through a shuffle join, which keeps most rows
and the hot keys out of the join. The result does not depend on the broadcast limit.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    log2,
    octet_length,
    struct,
    xxhash64,
)

from plantroom.llm.support.batches import (
    Columns,
    map_texts,
    select_id_and_text,
    sanitized_text,
)
from plantroom.runtime.scratch import materialize

MAX_BROADCAST_ITEMS = 500_000
MAX_BROADCAST_ITEM_BYTES = 32
# A text can produce one item per byte, and each item needs several machine words of memory.
_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class ItemSplitter:
    """A ``split`` function from texts to non-empty lists of items, and the items' SQL type."""

    split: Callable[[pa.Array], pa.ListArray]
    sql_type: str

    def count(self, docs: DataFrame) -> DataFrame:
        """Return each ``item`` with its ``count`` across all texts."""

        def count_block(block: pa.RecordBatch) -> Columns:
            return pc.value_counts(self.split(block["text"]).values).flatten()

        counts = map_texts(
            docs.select(sanitized_text()),
            count_block,
            f"item {self.sql_type}, count long",
        )
        return counts.groupBy("item").agg(F.sum("count").alias("count"))

    def sum_values(
        self,
        docs: DataFrame,
        lookup: DataFrame,
        add_values: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return ``n_items``, ``n_valued`` (items with a value) and their ``total`` per document.

        ``lookup`` has ``item``, ``count`` and ``value`` columns and supplies the broadcast items.
        ``add_values`` adds ``value`` to the occurrences (``doc_id``, ``item``) of all other items,
        dropping those without a value. Rows are deduplicated by id and text, and ``row_key``
        uniquely identifies each output row.
        """
        frequent = docs.sparkSession.sparkContext.broadcast(
            _collect_most_frequent(lookup)
        )

        def sum_block(block: pa.RecordBatch) -> Columns:
            item_lists, (items, values) = self.split(block["text"]), frequent.value
            indices = (
                pc.index_in(item_lists.values, value_set=items).fill_null(-1).to_numpy()
            )
            offsets = item_lists.offsets.to_numpy()
            missing = np.flatnonzero(indices < 0)
            rare_offsets = np.searchsorted(missing, offsets).astype(np.int32)
            rare_items = pa.ListArray.from_arrays(
                rare_offsets, item_lists.values.take(missing)
            )
            totals = np.add.reduceat(values[indices], offsets[:-1])
            counts = np.diff(offsets), np.diff(offsets - rare_offsets)
            return block["doc_id"], block["text_hash"], *counts, totals, rare_items

        keys = ["doc_id", "text_hash"]
        texts = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
        schema = (
            "doc_id long, text_hash long, n_items long, n_valued long, total double"
        )
        schema += f", rare array<{self.sql_type}>"
        partial_sums = materialize(map_texts(texts, sum_block, schema, _BLOCK_BYTES))
        occurrences = partial_sums.select(*keys, explode("rare").alias("item"))
        parts = partial_sums.selectExpr(
            *keys, "1 AS copies", "n_items", "n_valued", "total"
        ).union(add_values(occurrences).selectExpr(*keys, "0", "0", "1", "value"))
        return parts.groupBy(*keys).agg(
            F.max("n_items").alias("n_items"),
            expr("sum(n_valued) DIV sum(copies) AS n_valued"),
            expr("sum(total) / sum(copies) AS total"),
            struct(*keys).alias("row_key"),
        )


def _collect_most_frequent(lookup: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Collect up to `MAX_BROADCAST_ITEMS` short items, and their values with a trailing zero.

    The frequency cutoff comes from a histogram of log counts, which avoids sorting the items.
    """
    eligible = lookup.filter(
        octet_length(col("item").cast("string")) <= MAX_BROADCAST_ITEM_BYTES
    )
    bucketed = eligible.withColumn("level", floor(log2("count") * 8))
    histogram = sorted(bucketed.groupBy("level").count().collect(), reverse=True)
    totals = accumulate(size for _, size in histogram)
    levels = [
        level
        for (level, _), total in zip(histogram, totals)
        if total <= MAX_BROADCAST_ITEMS
    ]
    table = bucketed.filter(col("level").isin(levels)).select("item", "value").toArrow()
    return table["item"].combine_chunks(), np.append(table["value"].to_numpy(), 0.0)
