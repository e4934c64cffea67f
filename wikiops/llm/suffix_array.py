"""Non-recursive suffix array construction by suffix grouping.

Based on Baier, "Linear-time suffix sorting: a new approach for suffix array construction", 2016.
The first phase groups suffixes by their longest Lyndon prefix, in descending group order. The
second phase sorts the suffixes within each group, in ascending group order.

A group depends only on the groups adjacent to its members in the text. Instead of processing one
group at a time, each vectorized step therefore handles all groups with no pending dependencies.
The total number of member visits is linear in the number of suffixes.
"""

import numpy as np

from wikiops.llm.arrays import lengths_to_offsets, concat_ranges, run_boundaries


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of the integer array `symbols`, in lexicographic order."""
    groups = _SuffixGroups(symbols)
    groups.split_by_lyndon_prefix()
    groups.emit()
    return groups.order


class _SuffixGroups:
    """An ordered partition of the suffixes, in which lower groups contain smaller suffixes.

    Groups are stored contiguously in `order` and identified by their first index. A group's members
    are in text order and share a prefix, the *context*, which ends at ``end[i]`` for suffix ``i``.
    The empty suffix has its own group, -1.
    """

    def __init__(self, symbols: np.ndarray):
        self.length = length = len(symbols)
        self.order = np.empty(length, np.int64)
        self.group = np.full(length + 1, -1)
        self.size = np.zeros(length + 1, np.int64)
        self.end = np.arange(1, length + 1)
        self._regroup(np.arange(length), np.arange(length), symbols)

    def _regroup(
        self, slots: np.ndarray, members: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Sort `members` into `slots`, create one group per distinct key and return the group IDs."""
        sort_order = np.argsort(keys, kind="stable")
        boundaries = run_boundaries(keys[sort_order])
        groups = slots[boundaries[:-1]]
        sizes = boundaries[1:] - boundaries[:-1]
        self.order[slots] = members = members[sort_order]
        self.group[members] = np.repeat(groups, sizes)
        self.size[groups] = sizes
        return groups

    def split_by_lyndon_prefix(self) -> None:
        """Extend each context to the next smaller suffix, splitting groups whose contexts differ.

        A suffix whose context is followed by a suffix in a higher group is blocked until that
        suffix is complete. It is then unblocked through that suffix's previous-smaller pointer.
        """
        group, end = self.group, self.end
        is_complete = np.zeros(self.length + 1, bool)
        previous_smaller = np.full(self.length + 1, -1)
        pending_counts = np.zeros(self.length + 1, np.int64)
        active = np.arange(self.length)
        changed = np.flatnonzero(self.size)
        while len(changed):
            successors = end[active]
            blocked = active[
                (group[successors] > group[active]) & ~is_complete[successors]
            ]
            previous_smaller[end[blocked]] = blocked
            np.add.at(pending_counts, group[blocked], 1)
            ready = _distinct(
                changed[
                    (pending_counts[changed] == 0) & ~is_complete[self.order[changed]]
                ]
            )

            active, completed, changed = self._extend(ready)
            is_complete[completed] = True
            parents = previous_smaller[completed]
            notified_groups = group[parents[parents >= 0]]
            np.subtract.at(pending_counts, notified_groups, 1)
            changed = np.concatenate([changed, notified_groups])

    def _extend(self, ready: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split the `ready` groups; return their active and completed members and the new groups.

        A context may repeat several times in a row. If the run is followed by a lower group, its
        members are complete, and more repeats mean a larger suffix. If it is followed by a higher
        group, the last member appends that group's context, and more repeats mean a smaller suffix.
        """
        group = self.group
        end = self.end
        length = self.length
        slots = concat_ranges(ready, self.size[ready])
        members = self.order[slots]
        current_group = np.repeat(ready, self.size[ready])
        successors = end[members]
        next_group = group[successors]
        run_ends = _next_marked_index(next_group != current_group)
        repeats = run_ends - np.arange(len(members))
        next_is_higher = next_group[run_ends] > current_group
        extends_context = next_is_higher & (repeats == 0)
        keys = np.where(
            next_is_higher,
            2 * length + np.where(extends_context, next_group, -repeats),
            repeats,
        )

        completed = members[~next_is_higher]
        end[completed] = successors[run_ends[~next_is_higher]]
        end[members[extends_context]] = end[successors[extends_context]]
        return (
            members[next_is_higher],
            completed,
            self._regroup(slots, members, 3 * length * current_group + keys),
        )

    def emit(self) -> None:
        """Sort each group by the ranks of the suffixes after its contexts, once those are final."""
        rank, end, size = self.group, self.end, self.size
        unranked = self.order[size[rank[self.order]] > 1]
        blocked = unranked[size[rank[end[unranked]]] > 1]
        dependencies = rank[end[blocked]]
        dependants = np.sort(dependencies * self.length + rank[blocked]) % max(
            self.length, 1
        )
        dependant_counts = np.bincount(dependencies, minlength=len(size))
        dependant_offsets = lengths_to_offsets(dependant_counts)
        pending_counts = np.bincount(dependants, minlength=len(size))

        ready = np.flatnonzero((size > 1) & (pending_counts == 0))
        while len(ready):
            slots = concat_ranges(ready, size[ready])
            members = self.order[slots]
            keys = np.repeat(ready, size[ready]) * len(size) + rank[end[members]]
            self.order[slots] = members = members[np.argsort(keys, kind="stable")]
            rank[members] = slots
            notified_groups = dependants[
                concat_ranges(dependant_offsets[ready], dependant_counts[ready])
            ]
            np.subtract.at(pending_counts, notified_groups, 1)
            ready = _distinct(notified_groups[pending_counts[notified_groups] == 0])


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_boundaries(sorted_values)[:-1]]


def _next_marked_index(mask: np.ndarray) -> np.ndarray:
    """Return the index of the first True at or after each position. `mask` must end in True."""
    true_indices = np.flatnonzero(mask)
    return np.repeat(true_indices, true_indices - np.append(-1, true_indices)[:-1])


def shares_prefix_with_previous(
    symbols: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return whether each sorted suffix shares its first `width` symbols with its predecessor.

    Every suffix in `starts` must have at least `width` symbols. Within a repeated substring, a
    suffix and its predecessor advance together and their longest common prefix (LCP) shrinks by
    one per position, so symbols only need to be compared at the end of each such run.
    """
    predecessors = np.full(len(symbols) + 1, -1)
    predecessors[starts[1:]] = starts[:-1]
    current = np.flatnonzero(predecessors >= 0)
    previous = predecessors[current]
    is_run_end = (predecessors[current + 1] != previous + 1) | (
        symbols[current] != symbols[previous]
    )

    lcp = np.zeros(len(current), np.int64)
    matching = np.flatnonzero(is_run_end)
    for offset in range(width):
        matching = matching[
            symbols[current[matching] + offset] == symbols[previous[matching] + offset]
        ]
        lcp[matching] = offset + 1

    run_ends = _next_marked_index(is_run_end)
    shares_prefix = np.zeros(len(symbols), bool)
    shares_prefix[current] = lcp[run_ends] + current[run_ends] - current >= width
    return shares_prefix[starts]
