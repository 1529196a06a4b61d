"""Quality rules with adaptive thresholds per language and source, using only SQL functions.

Typical values vary: German has more capitals than English, and a programming forum has more
symbols than a news site. Each metric is therefore sketched per language and source, and a document
fails a rule if it lies far outside its group's quartiles. Unlike a fixed percentile cutoff, this
rejects nothing in a group without outliers. Small groups fall back to the merged sketches of their
language, and small languages fall back to those of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    transform,
    when,
)

from plantroom.llm import quantile_sketch
from plantroom.llm.support.batches import sanitized_text
from plantroom.llm.text_statistics import text_statistics
from plantroom.operators.skew import join_lookup
from plantroom.runtime.scratch import materialize

# The only fixed cutoffs: texts that are too short to measure or are highly repetitive.
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


@dataclass(frozen=True)
class QualityRule:
    """A metric, given as a SQL expression over `text_statistics`, that must not be unusually high.

    ``min_spread`` is a floor on a group's interquartile range. Without it, a single symbol would
    be an outlier in a group where most texts have none.
    """

    name: str
    measure: str
    min_spread: float
    also_low: bool = False


RULES = (
    QualityRule("symbols", "n_symbols / word_chars", min_spread=0.01),
    QualityRule("capitals", "n_capitals / word_chars", min_spread=0.06),
    QualityRule("digits", "n_digits / word_chars", min_spread=0.08),
    QualityRule("word_length", "word_chars / n_words", min_spread=1.0, also_low=True),
    QualityRule("duplicate_lines", "n_dup_lines / n_lines", min_spread=0.12),
)


@dataclass(frozen=True)
class ThresholdConfig:
    """The rules, IQR multiplier (``spreads``) and minimum group size used to set thresholds."""

    rules: Sequence[QualityRule] = RULES
    spreads: float = 3.0
    min_documents: int = 100


def evaluate_quality(
    docs: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return ``doc_id``, `text_statistics`, ``base_failed``, ``kept`` and ``failed_rules`` for
    each row. Rows are grouped by ``lang`` and ``source``, with null treated as a distinct value.

    Texts matching `BASE_FAILURE_CONDITION`, including null and empty ones, are rejected, do not
    affect the thresholds and skip all other rules. Duplicate rows are each counted and evaluated.
    A metric equal to a threshold passes.
    """
    return _apply_rules(docs, config)


def filter_by_quality(
    docs: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    return (
        _apply_rules(docs, config, struct("*").alias("row"))
        .filter("kept")
        .select("row.*")
    )


def compute_thresholds(doc_stats: DataFrame, config: ThresholdConfig) -> DataFrame:
    """Return a ``limits`` map keyed by rule name for each ``peers`` group (language and source)."""
    metrics = [
        expr(rule.measure).cast("double").alias(rule.name) for rule in config.rules
    ]
    values = doc_stats.filter(f"NOT ({BASE_FAILURE_CONDITION})").select(
        "peers", *metrics
    )
    values = values.unpivot("peers", None, "rule", "value")
    sketches = materialize(quantile_sketch.sketch(values, ["peers", "rule"], "value"))
    sketches = sketches.withColumn("language", struct("peers.lang"))

    def quartiles(name: str, *keys: str) -> DataFrame:
        merged = quantile_sketch.merge(sketches, keys)
        estimates = quantile_sketch.quantiles(
            merged, keys, {"lower": 0.25, "upper": 0.75}
        )
        return estimates.select(*keys, struct("size", "lower", "upper").alias(name))

    def with_fallback(primary_col: str, fallback_col: str) -> Column:
        has_enough_docs = col(f"{primary_col}.size") >= config.min_documents
        return when(has_enough_docs, col(primary_col)).otherwise(col(fallback_col))

    def get_rule_setting(name: str) -> Column:
        names, values = zip(
            *((rule.name, getattr(rule, name)) for rule in config.rules)
        )
        return map_from_arrays(lit(list(names)), lit(list(values)))[col("rule")]

    pooled = quartiles("in_language", "language", "rule").join(
        quartiles("in_all", "rule"), "rule"
    )
    pooled = pooled.select(
        "language", "rule", with_fallback("in_language", "in_all").alias("wider")
    )
    per_group = quartiles("own", "peers", "language", "rule")
    groups = join_lookup(per_group, pooled, ["language", "rule"], "peers")
    lower, upper = (
        with_fallback("own", "wider")[quartile] for quartile in ("lower", "upper")
    )
    margin = greatest(upper - lower, get_rule_setting("min_spread")) * config.spreads
    low = when(get_rule_setting("also_low"), lower - margin).otherwise(float("-inf"))
    limit = struct("rule", struct(low.alias("low"), (upper + margin).alias("high")))
    return groups.groupBy("peers").agg(
        map_from_entries(collect_list(limit)).alias("limits")
    )


def _apply_rules(
    docs: DataFrame, config: ThresholdConfig, *extra_cols: Column
) -> DataFrame:
    group_key = struct(
        *(col(name).cast("string").alias(name) for name in ("lang", "source"))
    )
    stats = inline(transform(array(sanitized_text()), text_statistics))
    doc_stats = materialize(
        docs.select("doc_id", *extra_cols, group_key.alias("peers"), stats)
    )
    # Materialize the thresholds so that the planner broadcasts them only if they are small enough.
    thresholds = materialize(compute_thresholds(doc_stats, config))

    def check_rule(rule: QualityRule) -> Column:
        limit = col("limits")[rule.name]
        return when(~expr(rule.measure).between(limit["low"], limit["high"]), rule.name)

    failures = array_compact(array(*map(check_rule, config.rules)))
    return (
        join_lookup(doc_stats, thresholds, ["peers"], "doc_id", "left")
        .withColumn("base_failed", expr(BASE_FAILURE_CONDITION))
        .withColumn("failures", when(col("base_failed"), array()).otherwise(failures))
        .selectExpr(
            "* EXCEPT (peers, limits, failures)",
            "NOT base_failed AND size(failures) = 0 AS kept",
            "failures AS failed_rules",
        )
    )
