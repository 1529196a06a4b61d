"""Tests that sequence packing places every token exactly once using first-fit decreasing."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from plantroom.llm.packing import PackingConfig, first_fit, pack_documents
from plantroom.llm.queries import END_ID, packed_pieces
from tests.llm.corpora import documents, get_reference_token_ids, make_edge_case_rows


@given(st.lists(st.integers(1, 20), max_size=70))
def test_tournament_tree_first_fit_matches_linear_scan(lengths):
    remaining_capacity = [20] * len(lengths)
    expected = []
    for length in lengths:
        expected.append(
            next(
                n for n, capacity in enumerate(remaining_capacity) if capacity >= length
            )
        )
        remaining_capacity[expected[-1]] -= length
    assert first_fit(lengths, 20) == expected


def test_packs_longest_first_and_breaks_ties_by_id(spark, word_tokenizer):
    docs_df = documents(
        spark, [(n, "a " * (size - 1)) for n, size in enumerate([3, 7, 3, 6, 14, 1])]
    )
    packed_df = pack_documents(
        docs_df, word_tokenizer, END_ID, PackingConfig(capacity=10, pad_id=9)
    )
    rows = packed_df.orderBy("sequence_id").collect()
    assert [[piece.doc_id for piece in row.pieces] for row in rows] == [
        [4],
        [1, 0],
        [3, 4],
        [2, 5],
    ]
    assert [len(row.token_ids) // 4 for row in rows] == [10, 10, 10, 4]


def test_packs_edge_case_rows_losslessly_and_deterministically(spark, word_tokenizer):
    docs_df = documents(spark, make_edge_case_rows())
    config = PackingConfig(100, 50_000, group_text_bytes=20_000)
    rows = sorted(pack_documents(docs_df, word_tokenizer, END_ID, config).collect())
    rerun_df = pack_documents(docs_df.coalesce(1), word_tokenizer, END_ID, config)
    assert rows == sorted(rerun_df.collect())
    packed_tokens = Counter()
    for row in rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert len(ids) == (row.n_tokens if row.n_tokens.bit_count() == 1 else 100)
        assert set(ids[row.n_tokens :]) <= {50_000}
        for piece in row.pieces:
            piece_tokens = ids[piece.offset : piece.offset + piece.length]
            packed_tokens.update(
                (piece.doc_id, *token) for token in enumerate(piece_tokens, piece.start)
            )
    assert packed_tokens == Counter(
        (doc_id, *token)
        for doc_id, text in make_edge_case_rows()
        for token in enumerate([*get_reference_token_ids(word_tokenizer, text), END_ID])
    )


def test_packs_many_duplicate_rows_in_multiple_batches(spark, word_tokenizer):
    docs_df = spark.range(25_000).selectExpr("1 AS doc_id", "'a' AS text")
    packed_df = pack_documents(
        docs_df, word_tokenizer, END_ID, PackingConfig(group_text_bytes=1000)
    )
    sizes = dict(packed_df.select("sequence_id", "n_tokens").collect())
    assert sum(sizes.values()) == 50_000 and max(sizes.values()) == 2048


def test_empty_input_returns_no_sequences(spark, word_tokenizer):
    assert pack_documents(documents(spark, []), word_tokenizer, END_ID).isEmpty()


def test_sample_pieces_cover_all_tokens_and_fill_sequences(
    spark, sample_folder, sample_documents, word_tokenizer
):
    tokens_by_doc = {
        doc_id: np.array(
            [*get_reference_token_ids(word_tokenizer, text), END_ID], "<u4"
        )
        for doc_id, text in sample_documents.select("doc_id", "text").collect()
    }
    pieces = packed_pieces(spark, sample_folder).collect()
    sequence_lengths = defaultdict(int)
    doc_offsets = {}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    for piece in sorted(pieces):
        tokens, end = tokens_by_doc[piece.doc_id], piece.start + piece.length
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets.get(piece.doc_id, 0),
            len(tokens),
        )
        assert piece.ids_crc32 == zlib.crc32(tokens[piece.start : end].tobytes())
        doc_offsets[piece.doc_id] = end
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)
