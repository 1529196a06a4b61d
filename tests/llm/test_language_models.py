"""Tests for PPM against a reference with explicit exclusion, and unigram scores against counts."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pytest

from plantroom.llm.ppm import BOUNDARY, PpmModel
from plantroom.llm.queries import language_model_scores
from plantroom.llm.support import tallies
from plantroom.llm.unigram_model import UnigramModel
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

TRAINING_TEXTS = [generate_text(n, 60) for n in range(8)] + [
    None,
    "x",
    "Same words again",
    "same words again",
]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


class ReferenceLanguageModel:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.steps(text):
                for start in range(order + 1):
                    self.followers[context[start:]][symbol] += 1

    def steps(self, text: str | None):
        symbols = (*[BOUNDARY] * self.order, *b" ".join(split_words(text)), BOUNDARY)
        return [
            (symbols[n - self.order : n], symbols[n])
            for n in range(self.order, len(symbols))
        ]

    def probability(self, context: tuple, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.followers.get(context[start:]):
                total = len(counts) + sum(
                    n for candidate, n in counts.items() if candidate not in excluded
                )
                if symbol in counts:
                    return escape_prob * counts[symbol] / total
                escape_prob, excluded = escape_prob * len(
                    counts
                ) / total, excluded | set(counts)
        return escape_prob / (257 - len(excluded))

    def score(self, text: str | None) -> float:
        ngram_counts = Counter(self.steps(text))
        return sum(
            n * math.log10(self.probability(*ngram))
            for ngram, n in ngram_counts.items()
        )


def compute_expected_baseline(counts: Counter, text: str | None) -> tuple:
    tokens = [*split_words(text), b""]
    log_denominator = math.log10(counts.total() + len(counts) + 1)
    score = sum(math.log10(counts[token] + 1) - log_denominator for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), pytest.approx(score)


def test_reference_model_probabilities_sum_to_one():
    reference_model = ReferenceLanguageModel(TRAINING_TEXTS, 2)
    for context in (tuple(b"ka"), tuple(b"qa"), tuple(b"qq")):
        assert sum(
            reference_model.probability(context, symbol) for symbol in range(257)
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "broadcast"), [(0, 5), (2, 0), (4, 500_000), (5, 100)]
)
def test_ppm_scores_match_reference_model(
    spark, monkeypatch, few_heavy_keys, order, broadcast
):
    monkeypatch.setattr(tallies, "MAX_BROADCAST_ITEMS", broadcast)
    model = PpmModel.train(documents(spark, enumerate(TRAINING_TEXTS)), order)
    reference_cls = ReferenceLanguageModel
    scores = (
        model.score(documents(spark, make_edge_case_rows()))
        .select("doc_id", "score")
        .collect()
    )
    expected = {
        doc_id: reference_cls(TRAINING_TEXTS, order).score(text)
        for doc_id, text in make_edge_case_rows()
    }
    assert len(scores) == len(expected) and dict(scores) == pytest.approx(expected)


@pytest.mark.parametrize("broadcast", [0, 20])
def test_unigram_scores_are_independent_of_broadcast_limit(
    spark, monkeypatch, broadcast
):
    monkeypatch.setattr(tallies, "MAX_BROADCAST_ITEMS", broadcast)
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*split_words(text), b""]
    )
    model = UnigramModel.train(documents(spark, enumerate(TRAINING_TEXTS)))
    actual = {
        row.doc_id: row[1:4]
        for row in model.score(documents(spark, make_edge_case_rows())).collect()
    }
    assert actual == {
        doc_id: compute_expected_baseline(counts, text)
        for doc_id, text in make_edge_case_rows()
    }


def test_handles_untrained_models_and_empty_input(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "ab")])
    ppm = PpmModel.train(empty_df)
    unigram = UnigramModel.train(empty_df)
    assert ppm.score(docs_df).first().bits_per_byte == pytest.approx(math.log2(257))
    assert unigram.score(docs_df).first()[1:4] == (2, 0, 0.0)
    assert ppm.score(empty_df).isEmpty() and unigram.score(empty_df).isEmpty()


def test_scores_sample_documents(spark, sample_folder, sample_documents):
    texts = dict(sample_documents.select("doc_id", "text").collect())
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = (texts[doc_id] for doc_id in texts.keys() - held_out_ids)
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), b""]
    )
    rows = language_model_scores(spark, sample_folder).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert {row.train_tokens for row in rows} == {counts.total()}
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == compute_expected_baseline(
            counts, texts[row.doc_id]
        )
    held_out_scores = sorted(row.bits_per_byte for row in rows if row.held_out)
    assert held_out_scores[len(held_out_scores) // 2] < 3
