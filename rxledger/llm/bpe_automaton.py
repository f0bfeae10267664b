"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

Follows the construction of Berglund, Martens and van der Merwe (2024). It starts with one state
that loops on every symbol, then applies each merge (u, v) -> w in rank order:

- wherever an arc u is followed by an arc v, add an arc w to the same target state;
- redirect the arcs u to a new copy of their target state, with the arc v removed.

All arcs with the same label share a target, so a state is identified by its incoming token. The
transition table is dense, so only removed arcs are stored. Removing v also removes the tokens later
built with v as their left part; columns are ordered so that these form a contiguous range. The
state for w is a copy of the state for v at the time of the merge, and falls back to its row.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np

NONE = -1

Merge = tuple[int, int, int]


@dataclass(frozen=True)
class Automaton:
    """The DFA transition table, with a trie for finding arc labels that match the input."""

    # Indexed by token: its table column, its right part and the rank of the merge that created it.
    column: np.ndarray
    fallback: np.ndarray
    made_by: np.ndarray
    # One entry per merge, sorted by table offset: the range of arcs it removed, and its rank.
    removed_from: np.ndarray
    removed_to: np.ndarray
    removed_by: np.ndarray
    labels: "LabelTrie"

    @classmethod
    def compile(
        cls, symbols: Mapping[int, int], merges: Iterable[Merge], vocab_size: int
    ) -> "Automaton":
        """Build the automaton from a symbol-to-token mapping and merges (u, v, w) in rank order."""
        token_symbols = {token: (symbol,) for symbol, token in symbols.items()}
        applicable = _applicable_merges(token_symbols, merges)
        # Iterating in reverse, width[t] counts t and the tokens built on it from this merge onward.
        width, offsets, spans = [1] * vocab_size, {}, []
        for left, right, merged in reversed(applicable):
            offsets[merged] = width[left]
            width[left] += width[merged]
            spans.append(width[right])
        column, fallback, made_by = np.zeros(vocab_size, np.int64), *np.full(
            (2, vocab_size), NONE
        )
        base_tokens = list(token_symbols)
        column[base_tokens] = np.cumsum(
            [0] + [width[token] for token in base_tokens[:-1]]
        )
        for rank, (left, right, merged) in enumerate(applicable):
            column[merged] = column[left] + offsets[merged]
            fallback[merged], made_by[merged] = right, rank
            token_symbols[merged] = token_symbols[left] + token_symbols[right]

        # An empty sentinel range sorts first, so the binary search always finds an entry.
        starts = np.array(
            [
                *(left * vocab_size + column[right] for left, right, _ in applicable),
                NONE,
            ]
        )
        stops = starts + np.array([*reversed(spans), 0])
        order = np.argsort(starts)
        labels = LabelTrie.build(token_symbols, vocab_size)
        return cls(
            column, fallback, made_by, starts[order], stops[order], order, labels
        )

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each token is allowed from its state. NONE is the start state."""
        allowed = np.ones(len(tokens), bool)
        pending = np.flatnonzero(states != NONE)
        rows = states[pending].astype(np.int64)
        columns = self.column[tokens[pending]]
        rank_limit = len(self.removed_by)
        while len(pending):
            offsets = rows * len(self.column) + columns
            range_idx = self.removed_from.searchsorted(offsets, "right") - 1
            removed = (offsets < self.removed_to[range_idx]) & (
                self.removed_by[range_idx] < rank_limit
            )
            allowed[pending[removed]] = False
            unresolved = ~removed & (self.fallback[rows] != NONE)
            pending = pending[unresolved]
            rows = rows[unresolved]
            columns = columns[unresolved]
            rows, rank_limit = self.fallback[rows], self.made_by[rows]
        return allowed

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words at `offsets` in `symbols`; return tokens and word offsets.

        Vectorized across words. Each word tries the longest matching arc first and backtracks when
        none is allowed. A prefix has exactly one accepted path, so no position is entered twice
        and the running time is linear in the word length.
        """
        length = self.labels.length
        shorter = self.labels.shorter
        longest = self.labels.longest_at(
            symbols, np.repeat(offsets[1:], np.diff(offsets))
        )
        # For each position, the token on the current path that ends there.
        path = np.full(len(symbols), NONE, np.int32)
        start, stop = offsets[:-1], offsets[1:]
        pos, token = start, longest[start]
        while len(pos):
            state = np.where(pos > start, path[pos - 1], NONE)
            backtrack = token == NONE
            advance = ~backtrack & self.has_arc(state, token)
            path[pos[backtrack] - 1] = NONE
            token = np.where(backtrack, state, token)
            pos = pos + length[token] * (advance.astype(np.int32) - backtrack)
            path[pos[advance] - 1] = token[advance]
            active = pos < stop
            start = start[active]
            stop = stop[active]
            pos = pos[active]
            token = np.where(advance[active], longest[pos], shorter[token[active]])
        token_ends = np.flatnonzero(path != NONE)
        return path[token_ends], token_ends.searchsorted(offsets)


@dataclass(frozen=True)
class LabelTrie:
    """A trie of token symbol sequences. Each arc is stored in slot `base[node] + symbol`."""

    base: np.ndarray
    owner: np.ndarray
    child: np.ndarray
    # Indexed by node: the longest token on the path from the root.
    token: np.ndarray
    # Indexed by token: its length in symbols, and the longest token that is a proper prefix of it.
    length: np.ndarray
    shorter: np.ndarray

    @classmethod
    def build(
        cls, token_symbols: Mapping[int, tuple[int, ...]], vocab_size: int
    ) -> "LabelTrie":
        children: list[dict[int, int]] = [{}]
        tokens = [NONE]
        length = np.zeros(vocab_size, np.int32)
        shorter = np.full(vocab_size, NONE, np.int32)
        for token, symbols in sorted(token_symbols.items(), key=lambda entry: entry[1]):
            node = 0
            for symbol in symbols:
                if symbol not in children[node]:
                    children[node][symbol] = len(children)
                    children.append({})
                    tokens.append(tokens[node])
                node = children[node][symbol]
            length[token], shorter[token], tokens[node] = (
                len(symbols),
                tokens[node],
                token,
            )

        # Trim each row to the symbols in use and pack the rows contiguously, padding both ends.
        padding = next_slot = max(children[0]) + 1
        base, arcs = np.zeros(len(children), np.int32), []
        for node, row in enumerate(children):
            if row:
                base[node] = offset = next_slot - min(row)
                arcs += [
                    (offset + symbol, node, child) for symbol, child in row.items()
                ]
                next_slot = offset + max(row) + 1
        slots, *values = np.array(arcs).T
        table = np.full((2, next_slot + padding), NONE, np.int32)
        table[:, slots] = values
        return cls(base, *table, np.array(tokens, np.int32), length, shorter)

    def longest_at(self, symbols: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the longest token matching at each position without passing its stop offset."""
        deepest = np.zeros(len(symbols), np.int32)
        start = pos = np.arange(len(symbols), dtype=np.int32)
        node = deepest[start]
        while len(start):
            slot = self.base[node] + symbols.take(pos, mode="clip")
            matched = (self.owner[slot] == node) & (pos < stops[start])
            start = start[matched]
            pos = pos[matched] + 1
            node = self.child[slot[matched]]
            deepest[start] = node
        return self.token[deepest]


def _applicable_merges(
    symbol_tokens: Iterable[int], merges: Iterable[Merge]
) -> list[Merge]:
    """Return the merges for which arc v can still follow arc u at their rank; others never apply."""
    applicable: list[Merge] = []
    pair_ranks: dict[tuple[int, int], int] = {}
    made_by = dict.fromkeys(symbol_tokens, NONE)
    defined = set(made_by)

    def get_boundary_parts(token: int, side: int) -> list[tuple[int, int]]:
        """Return the parts along one side of `token`, each with the merge rank that consumed it."""
        parts = [(token, len(applicable))]
        while (rank := made_by[parts[-1][0]]) != NONE:
            parts.append((applicable[rank][side], rank))
        return parts

    for left, right, merged in merges:
        if not {left, right} <= defined or merged in defined:
            raise ValueError(
                "each merge must make a new token out of tokens made before it"
            )
        defined.add(merged)
        if left not in made_by or right not in made_by:
            continue
        if not any(
            pair_ranks.get((suffix, prefix), len(applicable))
            < min(suffix_rank, prefix_rank + 1)
            for suffix, suffix_rank in get_boundary_parts(left, 1)
            for prefix, prefix_rank in get_boundary_parts(right, 0)
        ):
            pair_ranks[left, right] = made_by[merged] = len(applicable)
            applicable.append((left, right, merged))
    return applicable
