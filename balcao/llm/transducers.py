"""Deterministic weighted finite-state transducers and their composition.

Weights are log-odds and are summed along a path.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass

# The transition for a state and input symbol: (next state, output symbol, weight).
Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """A transition table with one arc per state and input symbol. State 0 is the start state."""

    arcs: tuple[dict[str, Arc], ...]

    @classmethod
    def from_rule(
        cls,
        transition: Callable[[Hashable, str], Arc],
        start: Hashable,
        alphabet: Iterable[str],
    ) -> "Transducer":
        """Build a transducer from a transition function. The reachable state set must be finite."""
        states, state_ids, table = [start], {start: 0}, []
        for state in states:
            arcs = {}
            for symbol in alphabet:
                next_state, output, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[symbol] = state_ids[next_state], output, weight
            table.append(arcs)
        return cls(tuple(table))

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that applies this one and feeds its output to `other`."""

        def transition(state_pair: tuple[int, int], symbol: str) -> Arc:
            self_state, intermediate, self_weight = self.arcs[state_pair[0]][symbol]
            other_state, output, other_weight = other.arcs[state_pair[1]][intermediate]
            return (self_state, other_state), output, self_weight + other_weight

        return Transducer.from_rule(transition, (0, 0), self.arcs[0])

    def transduce(self, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
        """Yield the output symbol and weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
