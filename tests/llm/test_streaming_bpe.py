"""Tests that the streaming encoder and decoder match the tokenizers library for any chunking."""

from __future__ import annotations

import hashlib
from array import array
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantroom.llm import streaming_bpe
from plantroom.llm.bpe_transducer import (
    BpeVocabulary,
    StreamingDecoder,
    StreamingEncoder,
    compute_lookahead,
)
from plantroom.llm.queries import bpe_round_trip
from tests.llm.corpora import (
    documents,
    library,
    get_reference_token_ids,
    make_edge_case_rows,
)

EDGE_CASE_FRAGMENTS = [
    "'",
    "l",
    "ll",
    "s",
    "re",
    " ",
    "  ",
    "\n",
    "1",
    "!",
    "é",
    "<|endoftext|>",
    "<|end",
    "ab",
]
TEXTS = st.lists(
    st.one_of(
        st.sampled_from(EDGE_CASE_FRAGMENTS),
        st.text(max_size=5),
        st.builds(
            str.__mul__, st.sampled_from(EDGE_CASE_FRAGMENTS), st.integers(2, 400)
        ),
    ),
    max_size=25,
).map("".join)


@pytest.fixture(scope="module")
def merges(byte_tokenizer) -> BpeVocabulary:
    return BpeVocabulary.from_definition(Path(byte_tokenizer).read_bytes())


@pytest.fixture(scope="module")
def encoder(merges) -> StreamingEncoder:
    return StreamingEncoder(merges)


@pytest.fixture(scope="module")
def decoder(merges) -> StreamingDecoder:
    return StreamingDecoder(merges)


@settings(max_examples=400, deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_encoder_matches_reference_for_any_chunk_size(
    byte_tokenizer, encoder, text, chunk_size
):
    prefix = b"".join(
        encoder.feed(text[i : i + chunk_size]) for i in range(0, len(text), chunk_size)
    )
    ids = array("I", prefix + encoder.feed("", is_last=True)).tolist()
    assert ids == get_reference_token_ids(byte_tokenizer, text)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.one_of(st.integers(90, 260), st.integers(0, 50_300))), st.integers(1, 5)
)
def test_decoder_matches_reference_for_arbitrary_ids(
    byte_tokenizer, decoder, ids, chunk_size
):
    prefix = "".join(
        decoder.feed(np.array(ids[i : i + chunk_size]))
        for i in range(0, len(ids), chunk_size)
    )
    text = prefix + decoder.feed(np.array([]), is_last=True)
    assert text == library(byte_tokenizer).decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("unit", ["a", "thequickbrownfox", " ", "=-", "7"])
def test_encodes_very_long_word_in_constant_memory(
    byte_tokenizer, merges, encoder, unit
):
    ids = array("I")
    for _ in range(200):
        ids.frombytes(encoder.feed(unit * 25))
        assert encoder.held < 4 * merges.lookahead
    ids.frombytes(encoder.feed("", is_last=True))
    assert ids.tolist() == get_reference_token_ids(byte_tokenizer, unit * 5000)


def test_appended_text_only_changes_tokens_within_lookahead():
    rules = [("c", "d"), ("b", "c"), ("a", "b"), ("d", "d")]

    def tokenize(text: str) -> list[str]:
        spaced = f" {'  '.join(text)} "
        for left, right in rules:
            spaced = spaced.replace(f" {left}  {right} ", f" {left}{right} ")
        return spaced.split()

    def count_retokenized_chars(text: str, length: int) -> int:
        for prefix_token, full_token in zip(tokenize(text[:length]), tokenize(text)):
            if prefix_token != full_token:
                break
            length -= len(prefix_token)
        return length

    texts = map("".join, product("abcd", repeat=6))
    max_retokenized = max(
        count_retokenized_chars(text, length) for text in texts for length in range(6)
    )
    assert max_retokenized == compute_lookahead(rules) == 3


def test_rejects_non_streamable_vocabularies(word_tokenizer):
    with pytest.raises(ValueError, match="one merge"):
        compute_lookahead([("ab", "c"), ("a", "b")])
    with pytest.raises(ValueError, match="plain byte-level"):
        BpeVocabulary.from_definition(Path(word_tokenizer).read_bytes())


def test_edge_case_rows_round_trip(spark, byte_tokenizer):
    rows = make_edge_case_rows()
    encoded_df = streaming_bpe.encode(documents(spark, rows), byte_tokenizer)
    expected = Counter(
        (doc_id, *get_reference_token_ids(byte_tokenizer, text))
        for doc_id, text in rows
    )
    assert Counter((doc_id, *ids) for doc_id, ids in encoded_df.collect()) == expected
    decoded = streaming_bpe.decode(encoded_df, byte_tokenizer).collect()
    assert Counter(map(tuple, decoded)) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_handles_null_token_ids_and_empty_input(spark, byte_tokenizer):
    tokens_df = spark.sql(
        "VALUES (1, NULL), (2, array(64, NULL, -1, 65)) AS t(doc_id, token_ids)"
    )
    assert sorted(streaming_bpe.decode(tokens_df, byte_tokenizer).collect()) == [
        (1, ""),
        (2, "ab"),
    ]
    assert streaming_bpe.round_trip(documents(spark, []), byte_tokenizer).isEmpty()


def test_sample_digests_match_reference(
    spark, sample_folder, sample_documents, byte_tokenizer
):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in sorted(sample_documents.select("doc_id", "text").collect()):
        ids = get_reference_token_ids(byte_tokenizer, text)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(text or ""),
            )
        )
    assert sorted(bpe_round_trip(spark, sample_folder).collect()) == expected
