"""Measure how much of a benchmark item a text contains, based on their shared n-gram windows.

Windows that are consecutive in both form a *run*. Template runs separated by only a few parts, for
example by an inserted word, form a *chain*. A chain is accepted as a whole, and only if the text
fills its slots consistently. Accepted matches are stored as intervals of the item's tokens.

Runs are detected from their endpoints and chains are validated only while they can add coverage, so
the running time is roughly linear even when both the text and the item are repetitive.
"""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import islice, product
from typing import NamedTuple

from wikiops.llm.templates import NAME_MARK, PART_SEPARATOR, UNIT_MARK

# "A" and "I" are also ordinary words, so they don't bind a name when the text and the item agree.
_ARTICLE_AND_PRONOUN = (f"{NAME_MARK}a", f"{NAME_MARK}i")


@dataclass(frozen=True)
class MatchingConfig:
    """Overlap thresholds for flagging a document as contaminated by a benchmark item.

    Matching windows of `window` tokens must cover `min_tokens` of the item's tokens, or all of a
    shorter item. An item shorter than `window` is treated as one window, with no minimum length.

    Slots alone can match by chance, so a chain needs at least ``max(3, window / 2)`` literal tokens.
    Its runs are at most `max_gap` parts apart. It may have up to `forgiven_clashes` slot conflicts:
    equal slots filled with different values, or a name that is already bound to another name.
    """

    window: int = 8
    min_tokens: int = 13
    max_gap: int = 8
    forgiven_clashes: int = 0


class _MatchRun(NamedTuple):
    """A range ``[first, stop)`` of item parts that appears `shift` parts later in the text."""

    shift: int
    first: int
    stop: int
    tokens: tuple[int, int]


class _IntervalSet:
    """A set of disjoint intervals, stored as a sorted list of their bounds."""

    def __init__(self):
        self._bounds = []

    def __contains__(self, token: int) -> bool:
        return bisect_right(self._bounds, token) % 2 == 1

    def __len__(self) -> int:
        return sum(self._bounds[1::2]) - sum(self._bounds[::2])

    def missing(self, start: int, end: int) -> int:
        low = bisect_right(self._bounds, start)
        high = bisect_left(self._bounds, end)
        gaps = (
            [start] * (low % 2 == 0) + self._bounds[low:high] + [end] * (high % 2 == 0)
        )
        return sum(gaps[1::2]) - sum(gaps[::2])

    def add(self, start: int, end: int) -> None:
        low = bisect_left(self._bounds, start)
        high = bisect_right(self._bounds, end)
        self._bounds[low:high] = [start] * (low % 2 == 0) + [end] * (high % 2 == 0)


def measure_leak(windows: list[dict], matching: MatchingConfig) -> tuple[int, int, int]:
    """Return the counts of matched item tokens, changed slots among them, and slot conflicts.

    Each of the distinct `windows` has an ``is_template`` flag and lists its occurrences in the item
    (``places``) and in the text (``found``).
    """
    covered = _IntervalSet()
    changed_slots = 0
    total_conflicts = 0
    for run in _build_runs([window for window in windows if not window["is_template"]]):
        covered.add(*run.tokens)

    def count_uncovered(chain: list[_MatchRun]) -> int:
        return sum(covered.missing(*run.tokens) for run in chain)

    templates = [window for window in windows if window["is_template"]]
    queue = [
        (-count_uncovered(chain), chain)
        for chain in _chain_runs(_build_runs(templates), matching.max_gap)
    ]
    heapify(queue)
    slots = _Slots(templates) if queue and queue[0][0] else None
    while queue and queue[0][0]:
        priority, chain = heappop(queue)
        if -count_uncovered(chain) != priority:
            heappush(queue, (-count_uncovered(chain), chain))
        elif slots.has_literals(chain):
            conflicts = len(
                list(islice(slots.clashes(chain), matching.forgiven_clashes + 1))
            )
            if conflicts <= matching.forgiven_clashes:
                changed_slots += sum(
                    token not in covered for token in slots.changed(chain)
                )
                total_conflicts += conflicts
                for run in chain:
                    covered.add(*run.tokens)
    return len(covered), changed_slots, total_conflicts


def _build_runs(windows: list[dict]) -> list[_MatchRun]:
    occurrences = {
        occ["position"]: occ for window in windows for occ in window["places"]
    }
    item_windows, text_windows = (
        {
            occ["position"]: window_id
            for window_id, window in enumerate(windows)
            for occ in window[side]
        }
        for side in ("places", "found")
    )

    def group_by_neighbour(window_ids: dict[int, int], step: int) -> list[dict]:
        grouped = [defaultdict(list) for _ in windows]
        for position, window_id in window_ids.items():
            grouped[window_id][window_ids.get(position + step)].append(position)
        return grouped

    def iter_endpoints(step: int) -> Iterator[tuple[int, int]]:
        """Yield (shift, item position) for each window match that cannot be extended by `step`."""
        for item_groups, text_groups in zip(
            group_by_neighbour(item_windows, step),
            group_by_neighbour(text_windows, step),
        ):
            for item_key, text_key in product(item_groups, text_groups):
                if item_key is None or item_key != text_key:
                    yield from (
                        (text_pos - pos, pos)
                        for pos, text_pos in product(
                            item_groups[item_key], text_groups[text_key]
                        )
                    )

    runs = []
    for (shift, first), (_, last) in zip(
        sorted(iter_endpoints(-1)), sorted(iter_endpoints(1))
    ):
        stop = last + occurrences[last]["parts"].count(PART_SEPARATOR) + 1
        runs.append(
            _MatchRun(
                shift,
                first,
                stop,
                (occurrences[first]["start"], occurrences[last]["end"]),
            )
        )
    return runs


def _chain_runs(runs: list[_MatchRun], max_gap: int) -> list[list[_MatchRun]]:
    """Chain runs in text order, appending each to the nearest preceding chain within `max_gap`."""
    gaps = sorted(product(range(max_gap + 1), repeat=2), key=sum)
    chains_by_end = {}
    for run in sorted(runs, key=lambda run: (run.first + run.shift, run.first)):
        ends = (
            (run.first - item_gap, run.first + run.shift - text_gap)
            for item_gap, text_gap in gaps
        )
        chain = next(
            (chains_by_end.pop(end) for end in ends if end in chains_by_end), []
        )
        chain.append(run)
        chains_by_end[run.stop, run.stop + run.shift] = chain
    return list(chains_by_end.values())


class _Slots:
    """Slot values of the item and the text, by position in their shared template `windows`."""

    def __init__(self, windows: list[dict]):
        self._item, self._text, self._tokens = {}, {}, {}
        for window in windows:
            for occurrence in window["found"]:
                parts = occurrence["parts"].split(PART_SEPARATOR)
                self._text.update(enumerate(parts, occurrence["position"]))
            for occurrence in window["places"]:
                parts = occurrence["parts"].split(PART_SEPARATOR)
                token = occurrence["start"]
                self._needed_literals = max(3, len(parts) / 2)
                for position, part in enumerate(parts, occurrence["position"]):
                    self._item[position], self._tokens[position] = part, token
                    token += part.count(" ") + 1
        slots = {pos: part for pos, part in sorted(self._item.items()) if part}
        counts = Counter(slots.values())
        self._slots, self._literals = list(slots), sorted(
            self._item.keys() - slots.keys()
        )
        self._bound = [
            pos
            for pos, part in slots.items()
            if counts[part] > 1 or part[0] == NAME_MARK
        ]

    def has_literals(self, chain: list[_MatchRun]) -> bool:
        return (
            sum(len(_indices_in_run(self._literals, run)) for run in chain)
            >= self._needed_literals
        )

    def changed(self, chain: list[_MatchRun]) -> Iterator[int]:
        """Yield the first token index of each slot whose value differs in the text."""
        return (
            self._tokens[pos]
            for pos, item_value, text_value in self._filled(self._slots, chain)
            if item_value != text_value
        )

    def clashes(self, chain: list[_MatchRun]) -> Iterator[int]:
        item_to_text, text_to_item = {}, {}
        for pos, item_value, text_value in self._filled(self._bound, chain):
            if item_value == text_value and item_value in _ARTICLE_AND_PRONOUN:
                continue
            if not _slot_values_match(
                item_to_text.setdefault(item_value, text_value), text_value
            ):
                yield pos
            elif item_value[0] == NAME_MARK and not _slot_values_match(
                text_to_item.setdefault(text_value, item_value), item_value
            ):
                yield pos

    def _filled(
        self, positions: list[int], chain: list[_MatchRun]
    ) -> Iterator[tuple[int, str, str]]:
        for run in chain:
            for pos in map(positions.__getitem__, _indices_in_run(positions, run)):
                yield pos, self._item[pos], self._text[pos + run.shift]


def _indices_in_run(positions: list[int], run: _MatchRun) -> range:
    return range(bisect_left(positions, run.first), bisect_left(positions, run.stop))


def _slot_values_match(left: str, right: str) -> bool:
    """Compare slot values, allowing plural units and names shortened to leading or trailing words."""
    if left[0] == UNIT_MARK:
        return left.removesuffix("s") == right.removesuffix("s")
    if left[0] == NAME_MARK:
        short, full = sorted((f" {left[1:]} ", f" {right[1:]} "), key=len)
        return full.startswith(short) or full.endswith(short)
    return left == right
