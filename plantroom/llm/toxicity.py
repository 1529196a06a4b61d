"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

Each text is converted to a sequence of token kinds and run through `abuse_grammar`. Match weights
are summed per clause with saturation, and a logistic model maps the total over all clauses and its
density to a score. Training on labels adds insults to the lexicon and fits the coefficients.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, lit, log1p, xxhash64

from plantroom.llm.abuse_grammar import CLAUSE_ENDS, TokenKind, MatchType, abuse_grammar
from plantroom.llm.abuse_lexicon import WORD, Lexicon, learn_lexicon
from plantroom.llm.support.batches import (
    Columns,
    get_worker_cached,
    map_texts,
    select_id_and_text,
)
from plantroom.llm.support.words import CachedWordEncoder
from plantroom.runtime.scratch import materialize

TOXICITY_THRESHOLD = 0.7
# Upper bound on a clause's weight, regardless of how many matches it contains.
MAX_CLAUSE_WEIGHT = 6.0

_LINE_END = "\N{PARAGRAPH SEPARATOR}"
_TOKEN_PATTERN = regex.compile(
    rf"""(?P<word>{WORD})|(?P<OTHER>\p{{N}}+)|(?P<OPEN_QUOTE>^\W?["“„](?=\w)|«)"""
    rf"""|(?P<CLOSE_QUOTE>["“”»])|(?P<PAUSE>[,;:])|(?P<STOP>[.!?]+)|(?P<LINE_END>{_LINE_END})"""
)
_MATCH_SCHEMA = (
    "doc_id long, n_words long, insults double, threats double, evidence double"
)
# Strength of the L2 regularization toward the untrained model's coefficients.
_PRIOR_STRENGTH = 0.2
_FITTING_STEPS = 2000


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic coefficients for `_features`. The defaults work without training."""

    lexicon: Lexicon = Lexicon()
    coefficients: tuple[float, float, float] = (-4.0, 3.0, 0.6)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 12_000
) -> ToxicityModel:
    """Train on at most ``max_examples`` rows of ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Labels are sampled by ID hash, and null labels are ignored. Texts are deduplicated and count as
    toxic if any duplicate is labeled toxic. Returns the untrained model if either class is missing.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    sampled_labels = broadcast(
        valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(max_examples)
    )
    labeled_docs = select_id_and_text(docs).join(sampled_labels, "doc_id")
    by_text = labeled_docs.groupBy(xxhash64("text").alias("example"), "text")
    examples = materialize(by_text.agg(F.max("toxic").alias("toxic")))
    label_by_id = dict(examples.select("example", "toxic").collect())
    if len(set(label_by_id.values())) < 2:
        return ToxicityModel()

    model = ToxicityModel(learn_lexicon(examples))
    matches_df = match_clauses(
        examples.withColumnRenamed("example", "doc_id"), model.lexicon
    )
    rows = sorted(matches_df.select("doc_id", *_features()).collect())
    features = np.array([row[1:] for row in rows])
    targets = [label_by_id[row[0]] for row in rows]
    coefficients = _fit_logistic(
        features, np.array(targets), np.array(model.coefficients)
    )
    return replace(model, coefficients=tuple(coefficients.tolist()))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return the `match_clauses` columns, a ``score`` from 0 to 1 and ``predicted`` (1 if toxic).

    The score depends only on the text. Null or empty texts have no matches and score lowest.
    """
    log_odds = sum(
        weight * feature for weight, feature in zip(model.coefficients, _features())
    )
    scored_df = match_clauses(docs, model.lexicon).withColumn(
        "score", 1 / (1 + exp(-log_odds))
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def match_clauses(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each row's ``n_words``, total match weights for ``insults`` and ``threats``, and
    ``evidence``, the sum of its clause weights.
    """
    return map_texts(
        select_id_and_text(docs), partial(_match_block, lexicon), _MATCH_SCHEMA
    )


def _features() -> list[Column]:
    per_hundred_words = 100 * col("evidence") / (col("n_words") + 1)
    return [lit(1.0), log1p("evidence"), log1p(per_hundred_words)]


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression, using a Hessian bound to keep each step stable."""
    hessian_bound = features.T @ features / 4 + _PRIOR_STRENGTH * np.eye(len(prior))
    preconditioner = np.linalg.inv(hessian_bound)
    coefficients = prior.copy()
    for _ in range(_FITTING_STEPS):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        coefficients += preconditioner @ (
            features.T @ (targets - probs) - _PRIOR_STRENGTH * (coefficients - prior)
        )
    # Clip the non-intercept coefficients at zero so that more abuse never lowers the score.
    return np.append(coefficients[0], np.maximum(coefficients[1:], 0))


def _classify_tokens(lexicon: Lexicon, words: list[str]) -> list[bytes]:
    def classify(token: regex.Match) -> TokenKind:
        return (
            lexicon.kind_of(token[0])
            if token.lastgroup == "word"
            else TokenKind[token.lastgroup]
        )

    return [
        bytes(map(classify, _TOKEN_PATTERN.finditer(word.lower().replace("’", "'"))))
        for word in words
    ]


def _match_block(lexicon: Lexicon, block: pa.RecordBatch) -> Columns:
    """Run the grammar on each line that contains a trigger word (an insult or violence term)."""
    classify = partial(_classify_tokens, lexicon)
    encoder = get_worker_cached(lexicon, lambda: CachedWordEncoder(classify, np.uint8))
    kinds, offsets = encoder(
        pc.replace_substring(block["text"], "\n", f" {_LINE_END} ")
    )
    line_offsets = np.union1d(offsets, np.flatnonzero(kinds == TokenKind.LINE_END))
    triggers = np.flatnonzero(
        (kinds == TokenKind.INSULT) | (kinds == TokenKind.VIOLENCE)
    )
    weights = np.zeros((len(MatchType), len(block)))
    evidence = np.zeros(len(block))
    for line_idx in np.unique(np.searchsorted(line_offsets, triggers, side="right")):
        symbols = kinds[line_offsets[line_idx - 1] : line_offsets[line_idx]]
        doc_idx = np.searchsorted(offsets, line_offsets[line_idx - 1], side="right") - 1
        clause_ids = np.isin(symbols, CLAUSE_ENDS).cumsum()
        clause_weights = Counter()
        for position, match_type, weight in abuse_grammar().run(symbols.tolist()):
            weights[match_type, doc_idx] += weight
            clause_weights[clause_ids[position]] += weight
        saturations = np.tanh(
            np.array(list(clause_weights.values())) / MAX_CLAUSE_WEIGHT
        )
        evidence[doc_idx] += MAX_CLAUSE_WEIGHT * saturations.sum()
    n_words = np.diff(
        np.searchsorted(np.flatnonzero(kinds < TokenKind.OPEN_QUOTE), offsets)
    )
    return block["doc_id"], n_words, *weights, evidence
