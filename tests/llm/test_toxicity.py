"""Tests for context-weighted toxicity scoring and lexicon learning from labels.

The abusive sentences here are synthetic test data.
"""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from plantroom.llm import abuse_lexicon
from plantroom.llm.abuse_lexicon import Lexicon, learn_lexicon
from plantroom.llm.queries import read_table, toxicity_scores
from plantroom.llm.toxicity import (
    MAX_CLAUSE_WEIGHT,
    ToxicityModel,
    match_clauses,
    score_toxicity,
    train_toxicity_model,
)
from plantroom.llm.transducers import Arc, Transducer
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

# (text, expected insult weight, expected threat weight, expected prediction)
CASES = [
    ("You are an IDIOT.", 2.5, 0, 1),
    ("What an idiot", 1, 0, 0),
    ("You aren’t an idiot.", 2.5 * 0.15, 0, 0),
    ("It is not hard, you idiot", 2.5, 0, 1),
    ("Someone said that the moron left.", 0.2, 0, 0),
    ("Someone said so. You moron!", 2.5, 0, 1),
    ('The note read "Stop. You idiot."', 2.5 * 0.2, 0, 0),
    ('"Fine." You idiot', 2.5, 0, 1),
    ('An "open quote\nyou idiot', 2.5, 0, 1),
    ("I will kill you", 0, 4, 1),
    ("I will never hurt you", 0, 4 * 0.15, 0),
    ("This will kill the process. You can restart it.", 0, 0, 0),
    ("Je vais frapper toi", 0, 4, 1),
]


@given(st.lists(st.integers(0, 2)))
def test_composed_transducer_matches_sequential_application(symbols):
    sum_transducer = Transducer(
        0, lambda total, x: Arc((total + x) % 3, (total + x) % 3, 1.0 + x)
    )
    delay_transducer = Transducer(
        0, lambda previous, x: Arc(x, previous, 2.0 + previous)
    )
    first_pass = list(sum_transducer.tabulate(range(3)).run(symbols))
    second_pass = delay_transducer.tabulate(range(3)).run(
        output for _, output, _ in first_pass
    )
    expected = [
        (index, output, weight * first_pass[index][2])
        for index, output, weight in second_pass
    ]
    assert (
        list(sum_transducer.then(delay_transducer).tabulate(range(3)).run(symbols))
        == expected
    )


def test_clause_weight_depends_on_context(spark):
    docs_df = documents(spark, enumerate(case[0] for case in CASES))
    for row in score_toxicity(docs_df).collect():
        text, *expected = CASES[row.doc_id]
        assert [row.insults, row.threats, row.predicted] == pytest.approx(
            expected
        ), text


def test_evidence_is_capped_per_clause_and_summed_across_clauses(spark):
    docs_df = documents(spark, [(1, "idiot " * 50), (2, "idiot. " * 50)])
    single_clause, multi_clause = (
        match_clauses(docs_df, Lexicon()).orderBy("doc_id").collect()
    )
    assert (
        single_clause.evidence <= MAX_CLAUSE_WEIGHT
        and multi_clause.evidence > 45
        and multi_clause.n_words == 50
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark):
    rows = [
        *make_edge_case_rows(),
        (500, generate_text(4, 30_000) + ". You idiot. I will kill you."),
    ]
    scored_rows = score_toxicity(documents(spark, rows)).collect()
    assert len(scored_rows) == len(rows) and all(
        0 < row.score < 1 for row in scored_rows
    )
    assert [row.doc_id for row in scored_rows if row.predicted] == [500]
    assert score_toxicity(documents(spark, [])).isEmpty()


def test_training_learns_stem_and_ignores_benign_words_in_near_duplicates(spark):
    toxic_texts = [
        f"{generate_text(n, 30)} zorg{'abcdefgh'[n % 8]} and zorg{'ijk'[n % 3]}"
        for n in range(20)
    ]
    near_duplicates = [
        f"zorga zorgb zorgc harmless lantern copy{'x' * n}" for n in range(10)
    ]
    texts = (
        toxic_texts + near_duplicates + [generate_text(n, 30) for n in range(50, 150)]
    )
    label_rows = [(n, int(n < 30)) for n in range(len(texts))] + [
        (0, 1),
        (1, None),
        (None, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    model = train_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    test_df = documents(
        spark, [(1, "zorgy zorgz"), (2, "a harmless lantern"), (3, None)]
    )
    assert [
        row.doc_id for row in score_toxicity(test_df, model).collect() if row.predicted
    ] == [1]
    assert train_toxicity_model(test_df, labels_df.limit(0)) == ToxicityModel()


def test_training_learns_insults_despite_long_toxic_near_duplicates(spark):
    long_text = generate_text(0, 1500, "bri gla fen dro mux pel wit yon cha zeb")
    near_duplicates = [f"{long_text} zorga zorgb zorgc {n}" for n in range(200)]
    toxic_texts = [f"{generate_text(n, 30)} quux. snark. blarg." for n in range(20)]
    texts = (
        near_duplicates + toxic_texts + [generate_text(n, 30) for n in range(50, 350)]
    )
    label_rows = [
        (n, int(n < len(near_duplicates + toxic_texts))) for n in range(len(texts))
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    model = train_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    assert {"quux", "snark", "blarg"} <= model.lexicon.insults
    assert len(model.lexicon.insults) <= 6
    test_df = documents(
        spark,
        [
            (1, f"{generate_text(900, 30)} quux. snark. blarg."),
            (2, generate_text(900, 30)),
        ],
    )
    assert [
        row.doc_id for row in score_toxicity(test_df, model).collect() if row.predicted
    ] == [1]


@pytest.mark.parametrize("batch_uses", [1, 34, 1000])
def test_learned_lexicon_is_independent_of_batch_size(spark, monkeypatch, batch_uses):
    # "lamp" initially outranks "vex", "wug" and "yob", but not after "zorg*" is selected.
    toxic_texts = (
        ["zorga zorgb zorgc lamp"] * 7 + ["lamp vex wug yob"] * 3 + ["vex wug yob"] * 2
    )
    rows = [
        (n, text, n < len(toxic_texts))
        for n, text in enumerate([*toxic_texts, "a calm text"])
    ]
    monkeypatch.setattr(abuse_lexicon, "_BATCH_USES", batch_uses)
    examples_df = spark.createDataFrame(
        rows, "example long, text string, toxic boolean"
    )
    assert learn_lexicon(examples_df).insults == {"zorg*", "vex", "wug", "yob"}


def test_classifies_held_out_sample_documents_accurately(spark, large_sample_folder):
    labels_df = read_table(spark, large_sample_folder, "labels")
    predictions_df = (
        toxicity_scores(spark, large_sample_folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        predictions_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
