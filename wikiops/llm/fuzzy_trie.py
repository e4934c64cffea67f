"""Fuzzy word lookup using a Levenshtein automaton intersected with a trie of terms.

Each state holds the trie nodes reachable from the input so far, with their minimum edit distances.
States are built lazily and cached in a transition table, so all words in a batch advance with one
array lookup per character. Most reach the dead state after a few characters.
"""

from collections.abc import Mapping

import numpy as np

NO_TERM = -1

# The transition table is reset when it exceeds this many states or cells.
_MAX_STATES, _MAX_CELLS = 300_000, 2**24
_WORDS_AT_ONCE = 2**15
_UNBUILT, _DEAD, _START = -1, 0, 1


class FuzzyTrie:
    """Matches words to the closest of `terms`, each with its own maximum edit distance.

    An edit inserts, deletes or substitutes one character. With `swaps`, it may also transpose two
    adjacent characters that are not otherwise edited. Ties go to the first term.
    """

    def __init__(self, terms: Mapping[str, int], swaps: bool = False):
        alphabet = sorted(set("".join(terms)))
        # Characters that appear in no term are equivalent, so they all map to symbol 0.
        self._symbols = np.zeros(0x110000, np.int32)
        self._symbols[list(map(ord, alphabet))] = np.arange(1, len(alphabet) + 1)
        self._width = len(alphabet) + 1
        self._children = [{}]
        self._budgets = [max(terms.values(), default=0)]
        self._ends = {}
        for term_id, (term, edits) in enumerate(terms.items()):
            self._ends[self._insert(term, edits)] = term_id, edits
        self._prefixes = len(self._children)
        self._swaps = {}
        if swaps:
            self._add_swaps()
        self._forget()

    def search(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the term index (or `NO_TERM`) and edit distance for each span of code points."""
        matches = np.zeros((len(starts), 2), np.int32)
        for batch_start in range(0, len(starts), _WORDS_AT_ONCE):
            if len(self._states) > min(_MAX_STATES, _MAX_CELLS // self._width):
                self._forget()
            batch = slice(batch_start, batch_start + _WORDS_AT_ONCE)
            final_states = self._run(code_points, starts[batch], ends[batch])
            matches[batch] = self._verdicts[final_states]
        return matches[:, 1], matches[:, 0]

    def _insert(self, term: str, edits: int) -> int:
        """Insert `term` into the trie. A node's budget is the largest edit limit in its subtree."""
        node = 0
        for symbol in self._symbols[list(map(ord, term))].tolist():
            node = self._children[node].setdefault(symbol, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._budgets.append(0)
            self._budgets[node] = max(self._budgets[node], edits)
        return node

    def _add_swaps(self) -> None:
        """Add transposition nodes that match each pair of adjacent characters in reverse order."""
        for node in range(self._prefixes):
            for first, child in self._children[node].items():
                for second, grandchild in self._children[child].items():
                    self._swaps.setdefault((node, second), []).append(
                        len(self._children)
                    )
                    self._children.append({first: grandchild})
                    self._budgets.append(self._budgets[grandchild])

    def _forget(self) -> None:
        self._states, self._numbers = [], {}
        self._moves = np.full(64 * self._width, _UNBUILT, np.int32)
        self._verdicts = np.zeros((64, 2), np.int32)
        self._state_of([])
        self._state_of([(0, 0)])

    def _run(
        self, code_points: np.ndarray, pos: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        final_states = np.full(len(pos), _DEAD)
        words = np.arange(len(pos))
        states = np.full(len(pos), _START)
        while len(words):
            cells = states * self._width + self._symbols.take(code_points.take(pos))
            for cell in np.unique(cells[self._moves.take(cells) == _UNBUILT]).tolist():
                next_state = self._step(*divmod(cell, self._width))
                self._moves[cell] = next_state
            states = self._moves.take(cells).astype(np.int64)
            pos = pos + 1
            final_states[words] = states
            active = np.flatnonzero((states != _DEAD) & (pos < ends))
            words = words[active]
            states = states[active]
            pos = pos[active]
            ends = ends[active]
        return final_states

    def _step(self, state: int, symbol: int) -> int:
        """Return the next state, consuming `symbol` as a match, insertion, substitution or swap."""
        reachable, budgets = [], self._budgets
        for entry in self._states[state]:
            edits, node = divmod(entry, len(budgets))
            if edits < budgets[node] and node < self._prefixes:
                targets = (
                    node,
                    *self._children[node].values(),
                    *self._swaps.get((node, symbol), ()),
                )
                reachable += [(target, edits + 1) for target in targets]
            if symbol in self._children[node]:
                reachable.append((self._children[node][symbol], edits))
        return self._state_of(reachable)

    def _state_of(self, pending: list[tuple[int, int]]) -> int:
        """Get or create the state id for these (node, edits) pairs, expanded with deletions."""
        min_edits, budgets = {}, self._budgets
        while pending:
            node, edits = pending.pop()
            if edits < min_edits.get(node, budgets[node] + 1):
                min_edits[node] = edits
                if edits < budgets[node] and node < self._prefixes:
                    pending += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        state = tuple(
            sorted(edits * len(budgets) + node for node, edits in min_edits.items())
        )
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id == len(self._verdicts):
                self._moves = np.append(
                    self._moves, np.full_like(self._moves, _UNBUILT)
                )
                self._verdicts = np.vstack([self._verdicts, self._verdicts])
            terminals = (
                (min_edits[node], *self._ends[node])
                for node in min_edits
                if node in self._ends
            )
            accepted = (
                (edits, term)
                for edits, term, max_edits in terminals
                if edits <= max_edits
            )
            self._verdicts[state_id] = min(accepted, default=(0, NO_TERM))
        return state_id
