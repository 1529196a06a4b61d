"""Text scoring with prediction by partial matching (PPM), using a trie stored as a table.

Each byte is predicted from the longest context seen in training. If the byte never followed that
context, the model codes an escape and backs off to the next shorter context, excluding the bytes
already ruled out by the longer one. Escapes are estimated with method C: the escape count is the
context's number of distinct successors. Below the empty context, unseen bytes are equally likely.

A trie path is packed into one integer: a leading 1 bit, then nine bits per symbol. A context has
at most 257 successors and 257 children, so frequent contexts do not skew groups or join keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    max_by,
    shiftright,
    when,
)

from plantroom.llm.support.arrays import lengths_to_offsets
from plantroom.llm.support.tallies import ItemSplitter
from plantroom.llm.support.words import split_words
from plantroom.operators.skew import join_group_summary, join_lookup
from plantroom.runtime.scratch import materialize

MAX_ORDER = 5
# End-of-text symbol, also used to pad the context at the start of a text.
BOUNDARY = 256

_SYMBOLS = 257
_BITS_PER_SYMBOL = 9
_ROOT = 1


@dataclass(frozen=True)
class PpmModel:
    """A pretrained PPM model over UTF-8 bytes, with ASCII lowercased and whitespace collapsed.

    ``edges`` holds each ``item`` (a context plus the next symbol) with its ``count`` and its log10
    probability ``value``. ``escapes`` holds each ``context`` with its log10 backoff weight
    ``escape``, which scales the next shorter context's probability for any unseen symbol.
    """

    order: int
    edges: DataFrame
    escapes: DataFrame

    @classmethod
    def train(cls, docs: DataFrame, order: int = 4) -> PpmModel:
        """Train on contexts of up to ``order`` bytes. Duplicate rows are counted each time."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
        full_paths = _path_splitter(order).count(docs)
        counts = (
            full_paths.select(_explode_suffixes(order), "count")
            .groupBy("path")
            .sum("count")
        )
        counts = counts.toDF("item", "count").withColumn("context", _context("item"))
        mass = F.sum(col("count") + 1).over(Window.partitionBy("context"))
        edge_counts = materialize(counts.withColumn("mass", mass))
        edges = edge_counts.select(
            "item", "count", log10(expr("count / mass")).alias("value")
        )
        return cls(order, edges, materialize(_escape_probabilities(edge_counts)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, each text's log10 probability ``score``, and its code length in
        ``bits_per_byte``. Both metrics count the end-of-text symbol as one byte.

        Null or blank texts contain only that symbol. Rows are deduplicated by id and text, and
        ``row_key`` is the join key for other scores. With no training data, the model is uniform.
        """
        full_paths = self.edges.filter(
            col("item") >= _ROOT << _BITS_PER_SYMBOL * (self.order + 1)
        )
        sums = _path_splitter(self.order).sum_values(docs, full_paths, self._evaluate)
        bits = (-col("total") * math.log2(10) / col("n_items")).alias("bits_per_byte")
        return sums.select("doc_id", col("total").alias("score"), bits, "row_key")

    def _evaluate(self, occurrences: DataFrame) -> DataFrame:
        """Look up each distinct item once, backing off only for items unseen in training."""
        item_counts = occurrences.groupBy("item").agg(count("*").alias("uses"))
        joined = materialize(item_counts.join(self.edges.drop("count"), "item", "left"))
        unseen = joined.filter("value IS NULL").drop("value")
        log_probs = joined.dropna(subset="value").unionByName(self._walk(unseen))
        return join_group_summary(occurrences, log_probs, ["item"], "uses", "doc_id")

    def _walk(self, items: DataFrame) -> DataFrame:
        """Score each item by its longest known suffix plus the escapes from longer contexts."""
        suffixes = materialize(items.select("*", _explode_suffixes(self.order)))
        contexts = (
            suffixes.select("path").distinct().withColumn("context", _context("path"))
        )
        path_scores = contexts.join(
            self.edges.selectExpr("item AS path", "value"), "path", "left"
        )
        path_scores = path_scores.join(self.escapes, "context", "left").drop("context")
        scored_suffixes = join_lookup(suffixes, path_scores, ["path"], "item")
        is_predicted = col("value").isNotNull()
        prediction = max_by("value", when(is_predicted, col("path")))
        escapes = F.sum(when(~is_predicted, col("escape")))
        uniform = lit(-math.log10(_SYMBOLS))
        log_prob = coalesce(prediction, uniform) + coalesce(escapes, lit(0.0))
        return scored_suffixes.groupBy(*items.columns).agg(log_prob.alias("value"))


def _escape_probabilities(edges: DataFrame) -> DataFrame:
    """Return each context's log10 escape probability, normalized by its parent's unexcluded mass.

    A context's successors are a subset of its parent's, so only those need to be excluded. The
    parent of the empty context gives each symbol a count of one.
    """
    n_symbols = floor(log2("item") / _BITS_PER_SYMBOL + 0.5).cast("int")
    children = edges.select(
        "context", "mass", _path_suffix("item", n_symbols - 1).alias("parent")
    )
    parents = edges.selectExpr(
        "item AS parent", "count AS excluded", "mass AS parent_mass"
    )
    uniform_defaults = {"excluded": 1, "parent_mass": _SYMBOLS}
    joined = children.join(parents, "parent", "left").fillna(uniform_defaults)
    remaining_mass = (F.max("parent_mass") - F.sum("excluded")) / F.max("parent_mass")
    escape = log10(count("*") / F.max("mass") / remaining_mass)
    return joined.groupBy("context").agg(escape.alias("escape"))


def _context(path_col: str) -> Column:
    return shiftright(path_col, _BITS_PER_SYMBOL)


def _path_suffix(path_col: str, n_symbols: Column) -> Column:
    """Return the last ``n_symbols`` symbols of a path, encoded as a path."""
    top_bit = call_function(
        "shiftleft", lit(_ROOT).cast("long"), n_symbols * _BITS_PER_SYMBOL
    )
    return col(path_col).bitwiseAND(top_bit - 1).bitwiseOR(top_bit)


def _explode_suffixes(order: int) -> Column:
    suffixes = [
        _path_suffix("item", lit(n_symbols)) for n_symbols in range(1, order + 2)
    ]
    return explode(array(*suffixes)).alias("path")


def _path_splitter(order: int) -> ItemSplitter:
    return ItemSplitter(partial(_longest_paths, order), "long")


def _longest_paths(order: int, texts: pa.Array) -> pa.ListArray:
    """Encode each byte and end-of-text symbol, together with its full context, as a path."""
    normalized = pc.binary_join(
        split_words(pc.ascii_lower(texts)), pa.scalar(" ", texts.type)
    )
    lengths = pc.binary_length(normalized).to_numpy()
    offsets = lengths_to_offsets(lengths + 1)
    data = np.frombuffer(normalized.buffers()[2] or b"", np.uint8, lengths.sum())
    symbols = np.insert(
        data.astype(np.int16), lengths_to_offsets(lengths)[1:], BOUNDARY
    )
    paths = np.full(len(symbols), _ROOT, np.int64)
    for lag in range(order, -1, -1):
        lagged = np.roll(symbols, lag)
        for position in range(lag):
            lagged[offsets[:-1][lengths >= position] + position] = BOUNDARY
        paths <<= _BITS_PER_SYMBOL
        paths |= lagged
    return pa.ListArray.from_arrays(offsets.astype(np.int32), paths)
