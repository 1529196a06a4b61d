"""A grammar for detecting abusive clauses, composed of five weighted finite-state transducers.

The input is a sequence of token kinds. The reported speech, negation and target transducers
annotate and weight the tokens in their scope, then the threat and insult transducers emit matches.
For example, "you idiot" scores higher than "what an idiot", while "you are no idiot" and
"he called me an idiot" score much lower.
"""

from __future__ import annotations

from enum import IntEnum
from functools import cache, reduce
from typing import NamedTuple

from plantroom.llm.transducers import Arc, ArcTable, Transducer

# Number of words in scope after a negation, a target or a component of a threat.
NEGATION_SCOPE = 3
TARGET_SCOPE = 4
THREAT_SCOPE = 3

REPORTED_WEIGHT = 0.2
NEGATED_WEIGHT = 0.15
TARGETED_WEIGHT = 2.5
THREAT_WEIGHT = 4.0
VIOLENCE_WEIGHT = 1.0


class TokenKind(IntEnum):
    """Category of a word or, from `OPEN_QUOTE` on, punctuation. A line end closes all scopes."""

    OTHER = 0
    INSULT = 1
    VIOLENCE = 2
    INTENT = 3
    TARGET = 4
    NEGATION = 5
    REPORT = 6
    OPEN_QUOTE = 7
    CLOSE_QUOTE = 8
    PAUSE = 9
    STOP = 10
    LINE_END = 11


class MatchType(IntEnum):
    INSULT = 0
    THREAT = 1


class _AnnotatedToken(NamedTuple):
    """A token kind with the annotations added by earlier transducers."""

    kind: TokenKind
    is_negated: bool = False
    ends_threat: bool = False


CLAUSE_ENDS = (TokenKind.PAUSE, TokenKind.STOP, TokenKind.LINE_END)


def _reported_speech_transition(state: str, kind: TokenKind) -> Arc:
    """Downweight tokens inside quotes or after a reporting verb in the same sentence."""
    if kind == TokenKind.OPEN_QUOTE:
        state = "quoted"
    elif kind in (TokenKind.CLOSE_QUOTE, TokenKind.LINE_END) or (
        kind == TokenKind.STOP and state == "reported"
    ):
        state = "own"
    elif kind == TokenKind.REPORT and state == "own":
        state = "reported"
    return Arc(state, _AnnotatedToken(kind), 1.0 if state == "own" else REPORTED_WEIGHT)


def _remaining_scope(
    left: int, word: _AnnotatedToken, trigger: TokenKind, length: int
) -> int:
    """Return the number of words remaining in a scope. A clause boundary closes the scope."""
    if word.kind == trigger:
        return length
    return 0 if word.kind in CLAUSE_ENDS else max(left - 1, 0)


def _negation_transition(left: int, word: _AnnotatedToken) -> Arc:
    """Flag tokens within a negation's scope and downweight negated insults."""
    weight = NEGATED_WEIGHT if left and word.kind == TokenKind.INSULT else 1.0
    scope = _remaining_scope(left, word, TokenKind.NEGATION, NEGATION_SCOPE)
    return Arc(scope, word._replace(is_negated=left > 0), weight)


def _target_transition(left: int, word: _AnnotatedToken) -> Arc:
    """Upweight an insult that closely follows a reference to a person."""
    weight = TARGETED_WEIGHT if left and word.kind == TokenKind.INSULT else 1.0
    return Arc(
        _remaining_scope(left, word, TokenKind.TARGET, TARGET_SCOPE), word, weight
    )


def _threat_transition(state: tuple[int, int, float], word: _AnnotatedToken) -> Arc:
    """Detect a violence token followed by a target, weighted higher after an intent token."""
    intent_left, violence_left, weight = state
    if word.kind == TokenKind.TARGET and violence_left:
        return Arc((0, 0, 0.0), word._replace(ends_threat=True), weight)
    if word.kind == TokenKind.VIOLENCE:
        weight = THREAT_WEIGHT if intent_left else VIOLENCE_WEIGHT
        weight *= NEGATED_WEIGHT if word.is_negated else 1.0
    intent_left = _remaining_scope(intent_left, word, TokenKind.INTENT, THREAT_SCOPE)
    violence_left = _remaining_scope(
        violence_left, word, TokenKind.VIOLENCE, THREAT_SCOPE
    )
    return Arc((intent_left, violence_left, weight if violence_left else 0.0), word)


def _insult_transition(state: None, word: _AnnotatedToken) -> Arc:
    """Emit a match for insults and completed threats, and nothing for other tokens."""
    if word.ends_threat:
        return Arc(state, MatchType.THREAT)
    return Arc(state, MatchType.INSULT if word.kind == TokenKind.INSULT else None)


@cache
def abuse_grammar() -> ArcTable:
    """Build the composed transducer from `TokenKind` to an optional weighted `MatchType`."""
    cascade = [
        Transducer("own", _reported_speech_transition),
        Transducer(0, _negation_transition),
        Transducer(0, _target_transition),
        Transducer((0, 0, 0.0), _threat_transition),
        Transducer(None, _insult_transition),
    ]
    return reduce(Transducer.then, cascade).tabulate(list(TokenKind))
