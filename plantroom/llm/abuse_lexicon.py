"""Lexicon for the abuse grammar: built-in word lists plus insults learned from labeled data."""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    rint,
    size,
    when,
)

from plantroom.llm.abuse_grammar import TokenKind
from plantroom.runtime.scratch import materialize

# Common words of each kind in English, German, French and Spanish, one language per line.
_BUILT_IN = {
    TokenKind.INSULT: """
        asshole bastard bitch cretin dumbass idiot idiots imbecile moron morons scum scumbag
        abschaum arschloch dummkopf trottel vollidiot
        abruti connard crétin imbécile salaud
        cabrón estúpido gilipollas idiota imbécil""",
    TokenKind.VIOLENCE: """
        hurt kill murder punch shoot stab strangle torture
        erschieße töte töten umbringen
        frapper tue tuer
        golpear matar mataré""",
    TokenKind.INTENT: """
        going gonna i'll shall we'll will
        werde werden
        allons vais
        vamos voy""",
    TokenKind.TARGET: """
        he he's her him she she's them they they're you you're your yourself
        dich dir du euch ihr
        toi tu vous
        eres tú usted ustedes""",
    TokenKind.NEGATION: """
        aren't cannot can't didn't doesn't don't isn't never no nobody not wasn't won't wouldn't
        kein keine nicht nie niemals
        jamais pas
        jamás nunca""",
    TokenKind.REPORT: """
        according called claimed claims said says shouted told wrote
        nannte sagt sagte schrieb
        dit écrit selon traité
        dice dijo llamó según""",
    TokenKind.PAUSE: """
        although but however
        aber sondern
        mais
        pero sino""",
}
_KINDS = {word: kind for kind, words in _BUILT_IN.items() for word in words.split()}

WORD = r"[\p{L}\p{M}]+(?:'[\p{L}\p{M}]+)*+"
# Trailing wildcard: the pattern matches any longer word that starts with its stem.
ANY_ENDING = "*"
STEM_LENGTHS = range(4, 9)

# An example is covered once the lexicon matches this many of its distinct words.
_WORDS_TO_EXPLAIN = 3
_MIN_GAIN = 3
# Longer clean texts are downweighted, since they are more likely to contain any given rare word.
_SHORT_TEXT_BYTES = 1000
# Below this clean-to-toxic ratio, clean examples are upweighted to keep common words out.
_CLEAN_PER_TOXIC = 6
# Votes are quantized to this step so that sums are exact and identical in Spark and Python.
_VOTE_STEP = 2.0**-24
# Maximum occurrences per collected batch. A candidate that exceeds this is collected on its own.
_BATCH_USES = 100_000


@dataclass(frozen=True)
class Lexicon:
    """The built-in words plus additional ``insults``, given as words or wildcard stems."""

    insults: frozenset[str] = frozenset()

    def kind_of(self, word: str) -> TokenKind:
        """Return the token kind of a lowercase word."""
        if word in _KINDS:
            return _KINDS[word]
        is_insult = word in self.insults or word[:-1].startswith(self._stems)
        return TokenKind.INSULT if is_insult else TokenKind.OTHER

    @cached_property
    def _stems(self) -> tuple[str, ...]:
        return tuple(
            pattern[:-1] for pattern in self.insults if pattern.endswith(ANY_ENDING)
        )


def learn_lexicon(examples_df: DataFrame, min_precision: float = 0.8) -> Lexicon:
    """Learn a small set of words and stems covering the ``toxic`` rows of a bounded training set.

    A candidate must occur in at least two toxic examples and few clean ones. Many benign words
    also qualify, by chance or through near-duplicates. Candidates are therefore selected greedily,
    and each is scored only on the examples that earlier selections have not yet covered.

    All candidates are considered. Spark ranks them by marginal gain, and the top batch is collected
    and selected from while it outranks the rest. This repeats until none reaches the minimum gain.
    """
    words = array_distinct(regexp_extract_all(lower("text"), lit(WORD), 0))
    n_toxic, n_clean = examples_df.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    clean_weight = max(1.0, _CLEAN_PER_TOXIC * n_toxic / max(n_clean, 1))
    penalty = clean_weight * least(
        lit(1.0), _SHORT_TEXT_BYTES / (octet_length("text") + 1)
    )
    penalty = rint(penalty / _VOTE_STEP) * _VOTE_STEP
    vote = when(col("toxic"), 1.0).otherwise(-penalty).alias("vote")
    occurrences_df = (
        examples_df.select("example", vote, explode(words).alias("word"))
        .withColumn("pattern", explode(_candidate_patterns(col("word"))))
        .dropna()
    )
    toxic_example = when(col("vote") > 0, col("example"))
    candidates_df = (
        occurrences_df.groupBy("pattern")
        .agg(
            count("*").alias("n_uses"),
            count(toxic_example).alias("support"),
            F.sum(F.abs("vote")).alias("votes"),
            (F.min(toxic_example) < F.max(toxic_example)).alias("is_spread"),
        )
        .filter(col("is_spread") & (col("support") >= col("votes") * min_precision))
        # Prune early: support is an upper bound on gain.
        .filter(col("support") >= _MIN_GAIN)
        .select("pattern", "n_uses")
    )
    occurrences_df = occurrences_df.join(materialize(candidates_df), "pattern")
    uncovered_df = materialize(
        occurrences_df.withColumn("room", lit(_WORDS_TO_EXPLAIN))
    )
    insults = set()
    while ranked := _rank_candidates(uncovered_df):
        selected = list(_greedy_cover(uncovered_df, ranked))
        insults.update(selected)
        uncovered_df = materialize(_filter_uncovered(uncovered_df, selected))
    return Lexicon(frozenset(insults))


def _candidate_patterns(word: Column) -> Column:
    stems = [
        when(F.length(word) > length, concat(word.substr(1, length), lit(ANY_ENDING)))
        for length in STEM_LENGTHS
    ]
    return array(word, *stems)


class _Occurrence(NamedTuple):
    """A word in an example that needs ``room`` more matched words to be covered."""

    example: int
    vote: float
    room: int
    word: str


def _priority(
    pattern: str, n_occurrences: int, gain: float
) -> tuple[float, int, bool, int, str]:
    """Return a sort key: highest gain, then most occurrences, then most specific pattern."""
    return -gain, -n_occurrences, ANY_ENDING in pattern, -len(pattern), pattern


def _rank_candidates(uncovered_df: DataFrame) -> list[Row]:
    """Return candidates that reach the minimum gain, in `_priority` order.

    The result holds either all such candidates or more than fit in one batch.
    """
    pattern = col("pattern")
    n_covered = least("count", "room")
    order = (
        desc("gain"),
        desc("n_uses"),
        pattern.contains(ANY_ENDING),
        -F.length(pattern),
    )
    return (
        uncovered_df.groupBy("pattern", "n_uses", "example", "vote", "room")
        .count()
        .groupBy("pattern", "n_uses")
        .agg(
            F.sum(col("vote") * n_covered).alias("gain"), F.sum("count").alias("n_open")
        )
        .filter(col("gain") >= _MIN_GAIN)
        .orderBy(*order, pattern)
        .take(_BATCH_USES // _MIN_GAIN + 2)
    )


def _greedy_cover(uncovered_df: DataFrame, ranked: list[Row]) -> Iterator[str]:
    """Select patterns from the first batch of ``ranked`` until one outside it may rank higher."""
    batch_size = max(
        bisect_right(list(accumulate(row.n_open for row in ranked)), _BATCH_USES), 1
    )
    by_pattern = _collect_occurrences(
        uncovered_df, (row.pattern for row in ranked[:batch_size])
    )
    n_occurrences = {row.pattern: row.n_uses for row in ranked}
    covered: set[_Occurrence] = set()
    match_counts: Counter[tuple[int, float, int]] = Counter()

    def count_new_matches(pattern: str) -> Counter[tuple[int, float, int]]:
        return Counter(
            (occ.example, occ.vote, occ.room) for occ in by_pattern[pattern] - covered
        )

    def compute_gain(pattern: str) -> float:
        return sum(
            vote
            * min(n_words, max(n_needed - match_counts[example, vote, n_needed], 0))
            for (example, vote, n_needed), n_words in count_new_matches(pattern).items()
        )

    queue = [
        _priority(row.pattern, row.n_uses, row.gain) for row in ranked[: batch_size + 1]
    ]
    while queue and queue[0][-1] in by_pattern:
        pattern = heapq.heappop(queue)[-1]
        priority = _priority(pattern, n_occurrences[pattern], compute_gain(pattern))
        if queue and priority > queue[0]:
            heapq.heappush(queue, priority)
        elif -priority[0] >= _MIN_GAIN:
            match_counts.update(count_new_matches(pattern))
            covered |= by_pattern[pattern]
            yield pattern


def _collect_occurrences(
    occurrences_df: DataFrame, patterns: Iterable[str]
) -> dict[str, set[_Occurrence]]:
    by_pattern: dict[str, set[_Occurrence]] = defaultdict(set)
    for pattern, *values in (
        _filter_by_patterns(occurrences_df, patterns)
        .select("pattern", *_Occurrence._fields)
        .collect()
    ):
        by_pattern[pattern].add(_Occurrence(*values))
    return by_pattern


def _filter_uncovered(occurrences_df: DataFrame, patterns: Iterable[str]) -> DataFrame:
    """Drop occurrences matched by ``patterns`` and those in examples that are now covered."""
    capped_words = F.slice(collect_set("word"), 1, _WORDS_TO_EXPLAIN).alias("matched")
    matches_df = (
        _filter_by_patterns(occurrences_df, patterns)
        .groupBy("example")
        .agg(capped_words)
    )
    matched_words = coalesce("matched", array())
    return (
        occurrences_df.join(broadcast(matches_df), "example", "left")
        .withColumn("room", col("room") - size(matched_words))
        .filter((col("room") > 0) & ~array_contains(matched_words, col("word")))
        .drop("matched")
    )


def _filter_by_patterns(
    occurrences_df: DataFrame, patterns: Iterable[str]
) -> DataFrame:
    patterns_df = occurrences_df.sparkSession.createDataFrame(
        pa.table({"pattern": list(patterns)})
    )
    return occurrences_df.join(broadcast(patterns_df), "pattern", "left_semi")
