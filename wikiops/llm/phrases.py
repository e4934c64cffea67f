"""Fuzzy matching of multi-word phrases in which any word may be misspelled.

Phrases are stored in a word-level trie. Each depth has a `FuzzyTrie` that maps an input word to the
closest phrase word at that depth. Only first words are searched for at every position; later words
are looked up only to extend a partial match.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np

from wikiops.llm.fuzzy_trie import NO_TERM, FuzzyTrie


class PhraseTrie:
    """Match `phrases`, keyed by id, within `word_edit_limit` per word and `max_edits` in total."""

    def __init__(
        self,
        phrases: Mapping[int, Sequence[str]],
        word_edit_limit: Callable[[str], int],
        max_edits: int,
    ):
        self._levels, self._max_edits = [], max_edits
        nodes = dict.fromkeys(phrases, 0)
        while nodes:
            depth = len(self._levels)
            words = dict.fromkeys(phrases[phrase_id][depth] for phrase_id in nodes)
            codes = {word: code for code, word in enumerate(words)}
            keys = [
                node << 32 | codes[phrases[phrase_id][depth]]
                for phrase_id, node in nodes.items()
            ]
            edges, children = np.unique(keys, return_inverse=True)
            terminals, next_nodes, nodes = (
                np.full(len(edges), NO_TERM),
                zip(nodes, children.tolist()),
                {},
            )
            for phrase_id, node in next_nodes:
                if len(phrases[phrase_id]) > depth + 1:
                    nodes[phrase_id] = node
                else:
                    terminals[node] = phrase_id
            word_trie = FuzzyTrie(
                {word: word_edit_limit(word) for word in words}, swaps=True
            )
            self._levels.append((word_trie, edges, terminals))

    def search(
        self,
        code_points: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        can_continue: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Return all matches as four rows: first word, last word, phrase id and edit count.

        Words are slices of `code_points`. `can_continue` takes word indices and returns whether a
        phrase may extend from each to the next word.
        """
        matches = [np.zeros((4, 0), np.int64)]
        first_words = np.arange(len(starts))
        nodes = edits = np.zeros(len(starts), np.int64)
        for depth, (word_trie, edges, terminals) in enumerate(self._levels):
            codes, word_edits = word_trie.search(
                code_points, starts[first_words + depth], ends[first_words + depth]
            )
            matched = np.flatnonzero(codes != NO_TERM)
            keys = nodes[matched] << 32 | codes[matched]
            edits = edits[matched] + word_edits[matched]
            nodes = np.searchsorted(edges, keys)
            valid = (edges.take(nodes, mode="clip") == keys) & (
                edits <= self._max_edits
            )
            first_words = first_words[matched[valid]]
            nodes = nodes[valid]
            edits = edits[valid]
            candidates = np.array(
                [first_words, first_words + depth, terminals[nodes], edits]
            )
            matches.append(candidates[:, terminals[nodes] != NO_TERM])
            active = can_continue(first_words + depth)
            first_words = first_words[active]
            nodes = nodes[active]
            edits = edits[active]
        return np.hstack(matches)
