"""Tests for the string-kernel classifier against exact kernel ridge regression and held-out data."""

from __future__ import annotations

import numpy as np
import pytest

from plantroom.llm import language_id
from plantroom.llm.language_id import (
    TrainingConfig,
    identify_languages,
    filter_by_language_score,
    extract_ngram_hashes,
    train_language_model,
)
from plantroom.llm.queries import document_languages
from tests.llm.corpora import documents, generate_text

SYLLABLES = {
    "aa": "ka lo mi ren tus",
    "bb": "schä öx wü pfy qz",
    "cc": "да не то ли му",
}


def make_labelled_rows(rows_per_language: int) -> list[tuple]:
    languages = list(SYLLABLES) * rows_per_language
    return [
        (n, generate_text(n, 5 + n % 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(900, None, "aa"), (901, "12 34", "zz"), (902, "no label", None)]
    return train_language_model(
        documents(spark, make_labelled_rows(40) + invalid_rows),
        TrainingConfig(landmarks=30),
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def extract_ngrams(text: str) -> set[str]:
        normalized = f" {' '.join(text.replace('.', ' ').split())} "
        return {
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        }

    def compute_kernel(left_texts: list[str], right_texts: list[str]) -> np.ndarray:
        left = list(map(extract_ngrams, left_texts))
        right = list(map(extract_ngrams, right_texts))
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in right] for a in left]
        )

    rows = make_labelled_rows(4)
    test_texts = ["kalo wüöx", "да ren", "tusmi"]
    train_texts = [row[1] for row in rows]
    targets = np.tile(np.eye(3), (4, 1))
    dual_coef = np.linalg.solve(
        compute_kernel(train_texts, train_texts) + 0.1 * np.eye(len(train_texts)),
        targets,
    )
    class_scores = np.maximum(compute_kernel(test_texts, train_texts) @ dual_coef, 0)

    trained_model = train_language_model(
        documents(spark, rows), TrainingConfig(longest_gram=3, ridge=0.1)
    )
    languages, scores = trained_model.predict(test_texts)
    assert list(languages) == [
        list(SYLLABLES)[index] for index in class_scores.argmax(axis=1)
    ]
    np.testing.assert_allclose(
        scores, class_scores.max(axis=1) / (class_scores.sum(axis=1) + 0.05), atol=0.01
    )


def test_classifies_held_out_sample_documents(spark, sample_folder, sample_documents):
    predictions = (
        document_languages(spark, sample_folder)
        .join(sample_documents, "doc_id")
        .collect()
    )
    assert len(predictions) == sample_documents.count()
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.97
    )


def test_duplicate_texts_do_not_shrink_training_sample(spark):
    rows = make_labelled_rows(60)
    config = TrainingConfig(examples_per_language=40, landmarks=30)
    duplicates = [(1000 + n, *rows[0][1:]) for n in range(20_000)]
    baseline, with_duplicates = (
        language_id._draw_sample(documents(spark, input_rows), config)[1]
        .filter("lang = 'aa'")
        .collect()
        for input_rows in (rows, rows + duplicates)
    )
    assert len(with_duplicates) == len(baseline) and 30 <= len(with_duplicates) <= 40
    assert sorted(with_duplicates) == sorted(baseline)


def test_returns_prediction_for_every_edge_case_row(spark, model):
    long_text = "1 " * 100_000 + generate_text(0, 20_000, SYLLABLES["cc"])
    rows = [
        (1, None),
        (2, ""),
        (3, "42 !"),
        (4, long_text, "aa"),
        (5, "KALO"),
        (5, "KALO"),
    ]
    predictions_df = identify_languages(
        documents(spark, [*rows, (None, "wüöx")]), model
    ).orderBy("doc_id")
    assert [(row.lang_pred, row.score > 0) for row in predictions_df.collect()] == [
        ("bb", True),
        *[("und", False)] * 3,
        ("cc", True),
        *[("aa", True)] * 2,
    ]
    assert model.languages == list(SYLLABLES)


def test_filter_drops_unknown_scripts_and_preserves_columns(spark, model):
    docs_df = documents(
        spark,
        [(1, generate_text(7, 30, SYLLABLES["bb"])), (2, "漢字 仮名 " * 9), (3, None)],
    )
    assert (
        filter_by_language_score(docs_df, model).collect()
        == docs_df.filter("doc_id = 1").collect()
    )


def test_untrained_model_predicts_undetermined_language(spark):
    untrained_model = train_language_model(documents(spark, []))
    docs_df = documents(spark, [(1, "a"), (2,)])
    assert {
        row[1:] for row in identify_languages(docs_df, untrained_model).collect()
    } == {("und", 0.0)}
    assert [
        row.doc_id
        for row in filter_by_language_score(docs_df, untrained_model).collect()
    ] == [1]
    assert identify_languages(documents(spark, []), untrained_model).isEmpty()


def test_chunking_long_text_preserves_all_ngrams(monkeypatch):
    expected = extract_ngram_hashes(generate_text(3, 200), 4)
    monkeypatch.setattr(language_id, "_CHARS_AT_ONCE", 7)
    assert np.array_equal(extract_ngram_hashes(generate_text(3, 200), 4), expected)
