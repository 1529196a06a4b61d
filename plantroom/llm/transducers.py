"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol.

Weights multiply under composition, so each transducer can scale the others' weights up or down.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple


class Arc(NamedTuple):
    """A transition with a target state, an output symbol and a weight."""

    target: Hashable
    output: Any
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A start state and a transition function that maps a state and an input symbol to an arc."""

    start: Hashable
    arc: Callable[[Any, Any], Arc]

    def then(self, other: Transducer) -> Transducer:
        """Return the composition that applies ``other`` to this transducer's output."""

        def transition(states: tuple[Hashable, Hashable], symbol: Any) -> Arc:
            first = self.arc(states[0], symbol)
            second = other.arc(states[1], first.output)
            return Arc(
                (first.target, second.target),
                second.output,
                first.weight * second.weight,
            )

        return Transducer((self.start, other.start), transition)

    def tabulate(self, alphabet: Sequence[Any]) -> ArcTable:
        """Build a transition table of the reachable states, with arcs in ``alphabet`` order."""
        states = [self.start]
        state_ids = {self.start: 0}
        rows = []
        while len(rows) < len(states):
            arcs = [self.arc(states[len(rows)], symbol) for symbol in alphabet]
            for arc in arcs:
                if arc.target not in state_ids:
                    state_ids[arc.target] = len(states)
                    states.append(arc.target)
            rows.append([arc._replace(target=state_ids[arc.target]) for arc in arcs])
        return ArcTable(rows)


@dataclass(frozen=True)
class ArcTable:
    """A compiled transducer that needs one lookup per symbol, regardless of composition depth."""

    rows: list[list[Arc]]

    def run(self, symbols: Iterable[int]) -> Iterator[tuple[int, Any, float]]:
        """Yield the position, output and weight of each transition whose output is not None."""
        state = 0
        for position, symbol in enumerate(symbols):
            state, output, weight = self.rows[state][symbol]
            if output is not None:
                yield position, output, weight
