"""Pack documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence capacity. Pieces are hashed into groups, and
each group is packed independently. Every group therefore has the length distribution of the whole
corpus, regardless of input order, and no task holds more than one group in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    desc,
    inline,
    lit,
    pmod,
    substring,
    transform,
    xxhash64,
)

from plantroom.llm.support.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    positions,
)
from plantroom.llm.support.batches import (
    Batches,
    Columns,
    map_groups,
    map_texts,
    shuffle_partitions,
    total_text_bytes,
    select_id_and_text,
)
from plantroom.llm.tokenizing import DocumentEncoder

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long"
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, token_ids binary, "
    f"pieces array<struct<{_PIECE_SCHEMA}, offset long>>"
)
_SEQUENCES_PER_GROUP = 1 << 32
_GROUPS_PER_TASK = 64


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Larger groups reduce padding but use more memory."""

    capacity: int = 2048
    pad_id: int = 0
    group_text_bytes: int = 8 << 20
    seed: int = 0

    def padded_lengths(self, lengths: np.ndarray) -> np.ndarray:
        """Round each length up to the capacity, unless it is a power of two."""
        return np.where(lengths & (lengths - 1) == 0, lengths, self.capacity)


def pack_documents(
    docs_df: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and return one row per packed sequence.

    ``token_ids`` holds little-endian uint32 ids as bytes. Everything after the first ``n_tokens``
    ids is padding. ``pieces`` records the document span at each offset. ``sequence_id`` is unique
    and deterministic, but not contiguous across groups.

    Every row is packed, including duplicates and rows with a null id. An empty text produces only
    ``eos_id``. Pieces of equal length are placed in ``doc_id`` order.
    """
    encoder = DocumentEncoder.load(docs_df.sparkSession, tokenizer_file, eos_id)
    num_groups = max(1, math.ceil(total_text_bytes(docs_df) / packing.group_text_bytes))
    split_fn = partial(_encode_and_split, encoder, packing.capacity)
    pieces_df = map_texts(
        select_id_and_text(docs_df), split_fn, f"{_PIECE_SCHEMA}, ids binary"
    )
    group = pmod(xxhash64(lit(packing.seed), "doc_id", "start", "ids"), lit(num_groups))
    sort_cols = [desc("length"), "doc_id", "start", "doc_tokens", "ids"]
    pack_fn = partial(_pack_group, packing, encoder.dtype)
    num_partitions = max(
        shuffle_partitions(docs_df.sparkSession), num_groups // _GROUPS_PER_TASK
    )
    grouped_df = pieces_df.withColumn("group", group)
    return map_groups(
        grouped_df, "group", sort_cols, pack_fn, _SEQUENCE_SCHEMA, num_partitions
    )


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Return one row per piece, with its slice of the sequence's ``token_ids``."""

    def add_token_ids(piece: Column) -> Column:
        token_ids = substring("token_ids", piece["offset"] * 4 + 1, piece["length"] * 4)
        return piece.withField("token_ids", token_ids)

    pieces_df = sequences_df.select(
        "sequence_id", inline(transform("pieces", add_token_ids))
    )
    location_cols = ["sequence_id", "offset"]
    return pieces_df.select(
        "doc_id", "start", "length", "doc_tokens", *location_cols, "token_ids"
    )


def first_fit(lengths: Sequence[int], capacity: int) -> list[int]:
    """Assign each length, in input order, to the first bin with enough free space.

    Bins are the leaves of a tournament tree in which each node stores the maximum free space in
    its subtree. Finding a bin and updating the tree are both O(log n).
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bin_ids = []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node if free_space[2 * node] >= length else 2 * node + 1
        bin_ids.append(node - num_leaves)
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bin_ids


def _encode_and_split(
    encoder: DocumentEncoder, capacity: int, block: pa.RecordBatch
) -> Columns:
    token_ids, offsets = encoder.encode(block["text"])
    doc_lengths = np.diff(offsets)
    piece_counts = (doc_lengths + capacity - 1) // capacity
    doc_idx = parent_indices(piece_counts)
    starts = positions(piece_counts) * capacity
    lengths = np.minimum(doc_lengths[doc_idx] - starts, capacity)
    payloads = to_binary_array(token_ids, lengths_to_offsets(lengths))
    return (
        block["doc_id"].take(doc_idx),
        starts,
        lengths,
        doc_lengths[doc_idx],
        payloads,
    )


def _pack_group(
    packing: PackingConfig, dtype: str, group: int, batches: Batches
) -> Iterator[Columns]:
    next_id = group * _SEQUENCES_PER_GROUP
    for pieces in _coalesce_batches(batches, 2 * packing.group_text_bytes):
        bin_ids = np.array(first_fit(pieces["length"].to_pylist(), packing.capacity))
        counts = np.bincount(bin_ids)
        sorted_pieces = pieces.take(np.argsort(bin_ids, kind="stable"))
        yield next_id + np.arange(len(counts)), *_build_padded_sequences(
            sorted_pieces, counts, packing, dtype
        )
        next_id += len(counts)


def _coalesce_batches(batches: Batches, max_tokens: int) -> Batches:
    """Concatenate a group's batches, flushing once the buffer exceeds ``max_tokens``.

    Only a group skewed by many identical rows is large enough to produce more than one batch.
    """
    buffer, num_tokens = [], 0
    for batch in batches:
        if num_tokens > max_tokens:
            yield pa.concat_batches(buffer)
            buffer, num_tokens = [], 0
        buffer.append(batch)
        num_tokens += pc.sum(batch["length"]).as_py()
    yield pa.concat_batches(buffer)


def _build_padded_sequences(
    pieces: pa.RecordBatch, counts: np.ndarray, packing: PackingConfig, dtype: str
) -> Columns:
    """Concatenate consecutive pieces into padded sequences, with ``counts[i]`` in sequence i."""
    piece_offsets = lengths_to_offsets(counts)
    seq_idx = parent_indices(counts)
    token_offsets = lengths_to_offsets(pieces["length"].to_numpy())
    n_tokens = np.diff(token_offsets[piece_offsets])
    offsets_in_seq = token_offsets[:-1] - token_offsets[piece_offsets[seq_idx]]
    seq_offsets = lengths_to_offsets(packing.padded_lengths(n_tokens))
    token_ids = np.full(seq_offsets[-1], packing.pad_id, "<u4")
    for start, payload in zip(
        seq_offsets[seq_idx] + offsets_in_seq, pieces["ids"].to_pylist()
    ):
        piece = np.frombuffer(payload, dtype)
        token_ids[start : start + len(piece)] = piece
    metadata = pieces.drop_columns(["ids", "group"]).append_column(
        "offset", pa.array(offsets_in_seq)
    )
    piece_lists = pa.ListArray.from_arrays(
        piece_offsets.astype(np.int32), metadata.to_struct_array()
    )
    return n_tokens, to_binary_array(token_ids, seq_offsets), piece_lists
