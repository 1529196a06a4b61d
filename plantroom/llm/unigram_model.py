"""A baseline word unigram language model with add-one smoothing."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log10

from plantroom.llm.support.tallies import ItemSplitter
from plantroom.llm.support.words import split_words
from plantroom.operators.skew import join_lookup
from plantroom.runtime.scratch import materialize


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into ASCII-lowercased words and append an empty string as the end token."""
    words = split_words(pc.ascii_lower(texts))
    offsets = words.offsets.to_numpy()
    end_token_idx = len(words.values)
    indices = np.insert(np.arange(end_token_idx), offsets[1:], end_token_idx)
    tokens = pa.concat_arrays([words.values, pa.array([""], words.values.type)]).take(
        indices
    )
    return pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets), dtype=np.int32), tokens
    )


_TOKEN_SPLITTER = ItemSplitter(_tokenize, "string")


@dataclass(frozen=True)
class UnigramModel:
    """The per-token counts, total token count and vocabulary size of the training corpus."""

    counts: DataFrame
    tokens: int
    distinct: int

    @classmethod
    def train(cls, docs: DataFrame) -> UnigramModel:
        """Count tokens in all rows, including duplicates. Null or empty texts add just an end token."""
        counts_df = materialize(_TOKEN_SPLITTER.count(docs))
        total_tokens, vocab_size = counts_df.agg(F.sum("count"), count("*")).first()
        return cls(counts_df, total_tokens or 0, vocab_size)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and the log10 probability ``score`` per text.

        Rows are deduplicated by ID and text, and ``row_key`` is the join key for other scores.
        If the training set was empty, all scores are zero.
        """
        vocab_df = self.counts.withColumn("value", log10(col("count") + 1))
        lookup_fn = partial(
            join_lookup, table=vocab_df.drop("count"), keys=["item"], row_id="doc_id"
        )
        totals_df = _TOKEN_SPLITTER.sum_values(docs, vocab_df, lookup_fn)
        log_normalizer = math.log10(self.tokens + self.distinct + 1)
        return totals_df.select(
            "doc_id",
            col("n_items").alias("n_tokens"),
            col("n_valued").alias("n_known"),
            (col("total") - col("n_items") * log_normalizer).alias("score"),
            "row_key",
        )
