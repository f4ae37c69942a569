"""Generalised suffix automaton over multiple sequences (Blumer et al., JACM 1987), stored in flat arrays."""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate


class SuffixAutomaton:
    """Accepts every substring of the input sequences. State 0 represents the empty string.

    Each state represents the substrings that share a set of end positions: the longest, of length ``lengths[state]``,
    and its suffixes down to, but not including, the longest substring of the suffix link ``links[state]``.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        self.links = array("i", [-1])
        self.lengths = array("i", [0])
        edges: list[dict[int, int]] = [{}]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(edges, state, symbol)
        self._first_edges = array("i", accumulate(map(len, edges), initial=0))
        self._symbols = array(
            "i", (symbol for out_edges in edges for symbol in sorted(out_edges))
        )
        self._targets = array(
            "i",
            (out_edges[symbol] for out_edges in edges for symbol in sorted(out_edges)),
        )

    def stream(
        self, symbols: Iterable[int], max_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol, capped at ``max_length``."""
        links = self.links
        lengths = self.lengths
        first_edges = self._first_edges
        edge_symbols = self._symbols
        state = match_length = 0
        for symbol in symbols:
            while True:
                end = first_edges[state + 1]
                edge = bisect_left(edge_symbols, symbol, first_edges[state], end)
                if edge < end and edge_symbols[edge] == symbol:
                    state = self._targets[edge]
                    match_length = match_length + 1
                    break
                if not state:
                    break
                state = links[state]
                match_length = lengths[state]
            if match_length > max_length:
                match_length = max_length
                if lengths[links[state]] == max_length:
                    state = links[state]
            yield state, match_length

    def _extend(self, edges: list[dict[int, int]], state: int, symbol: int) -> int:
        if symbol in edges[state]:
            return self._split(edges, state, symbol)
        new_state = self._add_state(edges, {}, self.lengths[state] + 1, 0)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._split(edges, state, symbol)
        return new_state

    def _split(self, edges: list[dict[int, int]], state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``symbol``, cloning the target if needed."""
        target = edges[state][symbol]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            edges, dict(edges[target]), self.lengths[state] + 1, self.links[target]
        )
        self.links[target] = clone
        while state >= 0 and edges[state].get(symbol) == target:
            edges[state][symbol] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self,
        edges: list[dict[int, int]],
        out_edges: dict[int, int],
        length: int,
        link: int,
    ) -> int:
        edges.append(out_edges)
        self.lengths.append(length)
        self.links.append(link)
        return len(edges) - 1
