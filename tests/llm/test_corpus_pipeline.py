"""Tests that each pipeline stage takes effect, keeps clean documents and handles edge cases."""

from __future__ import annotations

import corpus_pipeline
from plantroom.runtime.scratch import materialize
from tests.llm.corpora import documents, get_reference_token_ids, generate_text


def test_each_stage_removes_only_expected_documents(spark, word_tokenizer):
    clean_texts = {n: generate_text(n, 150) for n in range(30)} | {
        30: generate_text(30, 20_000)
    }
    clean_rows = [
        (n, text, "aa" if n % 5 else None, None) for n, text in clean_texts.items()
    ]
    low_quality = [
        (100, None),
        (101, ""),
        (102, "too short"),
        (103, generate_text(99, 60).replace(" ", " | ")),
    ]
    unknown_language = [(200, generate_text(1, 150, "да не то ли му ска про же ты бы"))]
    duplicates = [
        (300, clean_texts[1]),
        (301, f"{clean_texts[2]} ka"),
        clean_rows[3],
        (None, generate_text(77, 150)),
    ]
    docs_df = documents(spark, clean_rows + low_quality + unknown_language + duplicates)
    stages = dict(corpus_pipeline.STAGES)

    for name, expected_rows in [
        ("quality_rules", clean_rows + unknown_language + duplicates),
        ("language_id", clean_rows + duplicates),
        ("near_dedup", clean_rows),
    ]:
        docs_df = materialize(stages[name](spark, docs_df, ""))
        expected_df = documents(spark, expected_rows)
        assert docs_df.columns == expected_df.columns
        assert (
            docs_df.orderBy("doc_id").collect()
            == expected_df.orderBy("doc_id").collect()
        ), name

    token_counts = dict(
        stages["packing"](spark, docs_df, "").groupBy("doc_id").sum("length").collect()
    )
    assert token_counts == {
        n: len(get_reference_token_ids(word_tokenizer, text)) + 1
        for n, text in clean_texts.items()
    }


def test_empty_input_returns_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
