"""Find the token end offsets (in bytes) shared by two tokenizations, using galloping search.

Where two tokenizations agree, their end offset arrays are equal at a constant index shift, forming
a diagonal run. Each run is scanned with probes that double in length. At the end of a run, the
mismatched token group is resolved locally, which gives the index shift of the next run.

The arrays are split at a few shared ends into *lanes*, and each step is vectorized across lanes.
"""

import numpy as np

from wikiops.llm.arrays import interval_mask

# Approximate tokens per lane, and how many tokens to check for a shared end to start each lane at.
_LANE_TOKENS, _LANE_TRIES = 96, 6

# Groups still unresolved after this many linear steps are searched with a doubling window.
_MAX_LINEAR_STEPS = 24


def find_shared_ends(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common values in each of two increasing arrays.

    Both arrays must end with the same value.
    """
    if not len(a_ends):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b = _find_lane_starts(a_ends, b_ends)
    stops, runs = np.append(a[1:], len(a_ends)), []
    while len(a):
        lengths = _run_lengths(a_ends, b_ends, a, b, stops - a)
        runs.append((a, b, lengths))
        active = a + lengths < stops
        a, b = _advance_to_shared_end(
            a_ends, b_ends, (a + lengths)[active], (b + lengths)[active]
        )
        in_lane = a < stops[active]
        a = a[in_lane]
        b = b[in_lane]
        stops = stops[active][in_lane]
    a, b, lengths = map(np.concatenate, zip(*runs))
    masks = interval_mask(a, a + lengths, len(a_ends)), interval_mask(
        b, b + lengths, len(b_ends)
    )
    return np.flatnonzero(masks[0]), np.flatnonzero(masks[1])


def _find_lane_starts(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    first, _ = _advance_to_shared_end(
        a_ends, b_ends, np.zeros(1, np.int64), np.zeros(1, np.int64)
    )
    a_candidates = np.arange(first[0], len(a_ends), _LANE_TOKENS)[:, None] + np.arange(
        _LANE_TRIES
    )
    offsets = a_ends.take(a_candidates, mode="clip")
    b_candidates = np.searchsorted(b_ends, offsets)
    is_shared = b_ends[b_candidates] == offsets
    is_first = is_shared & (np.cumsum(is_shared, axis=1) == 1)
    return a_candidates[is_first], b_candidates[is_first]


def _run_lengths(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching ends from the shared ends at `a` and `b`, capped at `limits`."""
    lengths = np.ones(len(a), np.int64)
    active = np.arange(len(a))
    probe_size = 1
    while len(active):
        # Compare the whole probe range: matching last offsets could hide an earlier mismatch.
        steps = np.arange(probe_size, 2 * probe_size)[:, None]
        ends = a_ends.take(a[active] + steps, mode="clip")
        equal = ends == b_ends.take(b[active] + steps, mode="clip")
        lengths[active] += np.logical_and.accumulate(equal).sum(axis=0)
        probe_size *= 2
        active = active[(lengths[active] == probe_size) & (limits[active] > probe_size)]
    return np.minimum(lengths, limits)


def _advance_to_shared_end(
    a_ends: np.ndarray, b_ends: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Advance whichever of the indices `a` and `b` has the smaller end offset until both match."""
    unresolved = np.arange(len(a))
    for _ in range(_MAX_LINEAR_STEPS):
        delta = a_ends[a[unresolved]] - b_ends[b[unresolved]]
        a[unresolved[delta < 0]] += 1
        b[unresolved[delta > 0]] += 1
        unresolved = unresolved[delta != 0]
        if not len(unresolved):
            break
    for lane in unresolved:
        width, shared = _MAX_LINEAR_STEPS, ()
        while not len(shared):
            width *= 2
            windows = (
                a_ends[a[lane] : a[lane] + width],
                b_ends[b[lane] : b[lane] + width],
            )
            shared, a_idx, b_idx = np.intersect1d(
                *windows, assume_unique=True, return_indices=True
            )
        a[lane] += a_idx[0]
        b[lane] += b_idx[0]
    return a, b
