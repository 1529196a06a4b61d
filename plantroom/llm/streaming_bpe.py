"""Byte-level BPE encoding and decoding of DataFrames, built on `bpe_transducer`.

Results match the ``tokenizers`` library without added special tokens, truncation or padding. Each
input row produces one output row, including duplicates and rows with a null id. A null or empty
text encodes to no ids, and a null or empty id list decodes to an empty string. Texts of any length
are processed in chunks, so a task needs memory only for a row's input and output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from plantroom.llm.bpe_transducer import (
    BpeVocabulary,
    StreamingDecoder,
    StreamingEncoder,
)
from plantroom.llm.support.arrays import lengths_to_offsets
from plantroom.llm.support.batches import (
    Batches,
    Columns,
    get_worker_cached,
    map_batches,
    map_texts,
    select_id_and_text,
)

CHUNK_SIZE = 8192


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode each text, returning ``doc_id`` and ``token_ids``."""
    codec = _Codec(docs.sparkSession, tokenizer_file)

    def encode_block(block: pa.RecordBatch) -> Columns:
        return block["doc_id"], codec.encode(block["text"])

    return map_texts(
        select_id_and_text(docs), encode_block, "doc_id long, token_ids array<int>"
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each list of ``token_ids``, returning ``doc_id`` and ``text``."""
    codec = _Codec(encoded.sparkSession, tokenizer_file)

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        return (
            (batch["doc_id"], codec.decode(batch["token_ids"])) for batch in batches
        )

    ids = coalesce("token_ids", array()).alias("token_ids")
    df = encoded.select(col("doc_id").cast("long"), ids)
    return map_batches(df, decode_batches, "doc_id long, text string")


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and then decode each text, returning ``doc_id``, ``token_ids`` and ``decoded``."""
    codec = _Codec(docs.sparkSession, tokenizer_file)

    def round_trip_block(block: pa.RecordBatch) -> Columns:
        ids = codec.encode(block["text"])
        return block["doc_id"], ids, codec.decode(ids)

    schema = "doc_id long, token_ids array<int>, decoded string"
    return map_texts(select_id_and_text(docs), round_trip_block, schema)


class _Codec:
    """A broadcast vocabulary, from which each worker builds and caches an encoder and decoder."""

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        definition = Path(tokenizer_file).read_bytes()
        self._key = (BpeVocabulary, hashlib.sha256(definition).digest())
        self._merges = spark.sparkContext.broadcast(
            BpeVocabulary.from_definition(definition)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoder, _ = self._machines()
        id_buffers = [
            b"".join(_feed_in_chunks(encoder.feed, text)) for text in texts.to_pylist()
        ]
        flat_ids = np.frombuffer(b"".join(id_buffers), np.intc)
        offsets = (
            lengths_to_offsets([len(ids) for ids in id_buffers]) // flat_ids.itemsize
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), flat_ids)

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        _, decoder = self._machines()
        id_arrays = token_ids.to_numpy(zero_copy_only=False)
        return ["".join(_feed_in_chunks(decoder.feed, ids)) for ids in id_arrays]

    def _machines(self) -> tuple[StreamingEncoder, StreamingDecoder]:
        def build() -> tuple[StreamingEncoder, StreamingDecoder]:
            return StreamingEncoder(self._merges.value), StreamingDecoder(
                self._merges.value
            )

        return get_worker_cached(self._key, build)


def _feed_in_chunks(feed: Callable, data: Sequence) -> Iterator:
    for start in range(0, len(data), CHUNK_SIZE):
        yield feed(
            data[start : start + CHUNK_SIZE], is_last=start + CHUNK_SIZE >= len(data)
        )
