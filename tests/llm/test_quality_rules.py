"""Tests for text statistics against reference counts, and for per-group quality thresholds."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from plantroom.llm import quantile_sketch
from plantroom.llm.quality_rules import (
    ThresholdConfig,
    evaluate_quality,
    filter_by_quality,
)
from plantroom.llm.queries import quality_results, read_table
from plantroom.llm.queries_sql import QUALITY_COUNTS
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sql_rows,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_counts(text: str | None) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "#\r\n"], k=n)) for n in range(60)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(random_texts, 100),
        (999, "over and over " * 10_000),
    ]
    actual = (
        evaluate_quality(documents(spark, rows))
        .select("doc_id", *COUNT_COLUMNS)
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (n, *compute_expected_counts(text)) for n, text in rows
    )


def test_fixed_thresholds_at_boundary_values(spark):
    def make_text_with_repeat(num_words: int) -> str:
        return f"{generate_text(1, 15)} {generate_text(2, num_words - 30)} {generate_text(1, 15)}"

    texts = [
        generate_text(0, 19),
        generate_text(0, 20),
        make_text_with_repeat(99),
        make_text_with_repeat(100),
        None,
    ]
    results = (
        evaluate_quality(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.base_failed for row in results] == [True, False, True, False, True]
    assert all(row.kept != row.base_failed for row in results)


def test_thresholds_adapt_per_source_with_fallback_for_small_sources(
    spark, few_heavy_keys
):
    def make_markup_text(seed: int) -> str:
        return generate_text(seed, 60).replace(" ", "* ")

    rows = [(n, generate_text(n, 60), "aa", None) for n in range(200)]
    rows += [(n, make_markup_text(n), "bb", "wiki") for n in range(200, 230)]
    rows += [(n, make_markup_text(n), "aa", "wiki") for n in range(230, 250)]
    rows += [
        (901, make_markup_text(1), "aa", None),
        (902, make_markup_text(2), "bb", "tiny"),
    ]
    rows += [
        (903, make_markup_text(3), None, "tiny"),
        (904, generate_text(4, 60).upper(), "aa", "wiki"),
    ]
    docs_df = documents(spark, rows + rows[:1])
    config = ThresholdConfig(min_documents=20)
    rejected_df = (
        evaluate_quality(docs_df, config)
        .filter("NOT kept")
        .select("doc_id", "failed_rules")
    )
    assert dict(rejected_df.collect()) == {
        901: ["symbols"],
        903: ["symbols"],
        904: ["capitals"],
    }
    filtered_df = filter_by_quality(docs_df, config)
    assert filtered_df.columns == docs_df.columns
    assert Counter(filtered_df.collect()) == Counter(
        docs_df.filter("doc_id NOT IN (901, 903, 904)").collect()
    )


def test_merged_sketch_quantiles_are_within_error_bound(spark):
    values = np.random.default_rng(0).lognormal(0, 3, 2000)
    rows = [(1, n % 7, x) for n, x in enumerate(values.tolist())]
    df = spark.createDataFrame(rows, "g int, day int, x double")
    merged_df = quantile_sketch.merge(
        quantile_sketch.sketch(df, ["g", "day"], "x"), ["g"]
    )
    assert sorted(merged_df.collect()) == sorted(
        quantile_sketch.sketch(df, ["g"], "x").collect()
    )
    actual = quantile_sketch.quantiles(
        merged_df, ["g"], {"a": 0.1, "b": 0.5, "c": 0.99}
    ).first()
    exact_quantiles = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert actual[1:] == pytest.approx([2000, *exact_quantiles], rel=0.0101)


def test_empty_input_returns_no_results(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_sample_results_match_reference_sql_and_labels(spark, sample_folder):
    results_df = quality_results(spark, sample_folder)
    counts = results_df.select("doc_id", *COUNT_COLUMNS, "base_failed").collect()
    assert sorted(counts) == collect_sql_rows(
        QUALITY_COUNTS, sample_folder, "documents"
    )
    labelled_df = results_df.join(read_table(spark, sample_folder, "labels"), "doc_id")
    base_passed_df = labelled_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    pass_rates = dict(base_passed_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1
