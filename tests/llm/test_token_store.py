"""Tests that tokenizer output round-trips through token shards and their perfect hash index."""

from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantroom.llm.perfect_hash import PerfectHash
from plantroom.llm.queries import END_ID, token_store_round_trip
from plantroom.llm.token_store import TokenStore, write_token_store
from plantroom.llm.tokenizing import DocumentEncoder
from tests.llm.corpora import (
    documents,
    get_reference_token_ids,
    make_edge_case_rows,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *" \n.,'~!1JsÉ\N{COMBINING CARON}",
    " Word",
    "'S",
    "<|endoftext|>",
    " <|Endoftext|>",
]
TEXT_FRAGMENTS = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)


def unpack_token_ids(row) -> list[int]:
    return np.frombuffer(row.token_ids, "<u4").tolist()


@given(st.sets(st.integers(-(2**63), 2**63 - 1), max_size=300))
def test_perfect_hash_is_minimal_and_collision_free(keys):
    key_array = np.array(sorted(keys), np.int64)
    serialized = PerfectHash.build(key_array).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(key_array)) == list(
        range(len(keys))
    )


def test_perfect_hash_is_compact_and_rejects_duplicate_keys():
    assert len(PerfectHash.build(np.arange(100_000)).to_bytes()) * 8 < 3.5 * 100_000
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([4, 4]))


@pytest.fixture(scope="module")
def encoder(spark, word_tokenizer) -> DocumentEncoder:
    return DocumentEncoder.load(spark, word_tokenizer, END_ID)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), min_size=2, max_size=5)
)
def test_encoder_fast_paths_match_full_text_encoding(encoder, word_tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts)[1:])
    actual = [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
    assert actual == [
        [*get_reference_token_ids(word_tokenizer, text), END_ID] for text in texts[1:]
    ]


def test_sample_documents_round_trip(
    spark, sample_folder, sample_documents, word_tokenizer
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_documents.select("doc_id", "text").collect()):
        ids = np.array([*get_reference_token_ids(word_tokenizer, text), END_ID], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(token_store_round_trip(spark, sample_folder).collect()) == expected


@pytest.mark.parametrize(
    ("name", "end_id"), [("word_tokenizer", 1), ("byte_tokenizer", 70_000)]
)
def test_stores_all_edge_case_rows_in_order(spark, tmp_path, request, name, end_id):
    tokenizer = request.getfixturevalue(name)
    rows = make_edge_case_rows()
    store = write_token_store(
        documents(spark, rows), f"{tmp_path}/a store", tokenizer, end_id, 4
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    expected = [
        (doc_id, [*get_reference_token_ids(tokenizer, text), end_id])
        for doc_id, text in sorted_rows
    ]

    scanned = store.scan(spark).orderBy("start").collect()
    assert [(row.doc_id, unpack_token_ids(row)) for row in scanned] == expected
    shard_bytes = [
        Path(store.folder, file).read_bytes()
        for _, (file, _) in sorted(store.shards.items())
    ]
    expected_tokens = [token for _, ids in expected for token in ids]
    assert np.frombuffer(b"".join(shard_bytes), store.dtype).tolist() == expected_tokens
    assert all(store.get(doc_id).tolist() == ids for doc_id, ids in expected[:-1])


def test_fingerprints_reject_unknown_keys(spark, tmp_path, word_tokenizer):
    docs_df = documents(spark, [(2 * n, generate_text(n, 3)) for n in range(300)])
    write_token_store(docs_df, str(tmp_path / "store"), word_tokenizer, END_ID)
    store = TokenStore.open(spark, str(tmp_path / "store"))
    assert all(store.get(missing_id) is None for missing_id in range(1, 600, 2))
    lookup_df = documents(spark, [(n,) for n in [*range(100), 4, 4, None]])
    actual = Counter(row.doc_id for row in store.fetch(lookup_df).collect())
    assert actual == Counter(range(0, 100, 2))


def test_ignores_orphaned_files_from_failed_attempts(spark, tmp_path, word_tokenizer):
    (tmp_path / "shards").mkdir()
    (tmp_path / "shards" / "000000-lost.bin").write_bytes(b"half a shard")
    store = write_token_store(
        documents(spark, [(1, None)]), str(tmp_path), word_tokenizer, END_ID
    )
    assert [
        (row.start, unpack_token_ids(row)) for row in store.scan(spark).collect()
    ] == [(0, [END_ID])]


def test_empty_input_creates_empty_store(spark, tmp_path, word_tokenizer):
    store = write_token_store(
        documents(spark, []), str(tmp_path), word_tokenizer, END_ID
    )
    assert store.get(1) is None
    assert (
        store.scan(spark).isEmpty() and store.fetch(documents(spark, [(1,)])).isEmpty()
    )
