"""Depth-limited most-significant-digit (MSD) radix sort of suffixes.

After sorting ``depth`` bytes, each group of suffixes holds exactly the occurrences of one window.
The first digit of a suffix is its window's *anchor*: a content-defined substring about a third of
the window long (a minimizer, see Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Equal windows
have equal anchors, and adjacent windows usually share one, so they can be processed as a *run*.
The remaining digits are the window's bytes, eight at a time.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cuadre.llm.arrays import run_start_mask, concat_ranges, unaligned_view
from cuadre.llm.hashing import hash_spans

DIGIT_BYTES = 8
MAX_DEPTH = 4096

# Each rank packs its position into the low 16 bits, which limits a pass to this many bytes.
_PASS_BYTES = 2**16
# Odd multipliers that hash the two halves of an 8-byte value to 32 bits.
_HASH_MULTIPLIERS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)


class Runs(NamedTuple):
    """Parallel arrays of each run's start offset, window count, anchor offset and anchor hash."""

    firsts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray

    def where(self, selection: np.ndarray | slice) -> "Runs":
        return Runs(*(column[selection] for column in self))


def anchor_length(depth: int) -> int:
    return max(depth // 3 // DIGIT_BYTES, 1) * DIGIT_BYTES


def find_runs(data: np.ndarray, offsets: np.ndarray, depth: int) -> Runs:
    """Group windows into runs that share an anchor. Texts must be at least ``depth`` bytes long."""
    n_windows = len(data) - depth + 1
    n_candidates = depth - anchor_length(depth) + 1
    window_anchors = np.empty(n_windows, np.int32)
    for start in range(0, n_windows, _PASS_BYTES - depth):
        count = min(_PASS_BYTES - depth, n_windows - start)
        halves = unaligned_view(
            data[start : start + count + n_candidates + 6], "<u4"
        ).copy()
        ranks = (
            halves[:-4] * _HASH_MULTIPLIERS[0] + halves[4:] * _HASH_MULTIPLIERS[1]
        ) & 0xFFFF0000
        ranks |= np.arange(len(ranks), dtype=np.uint32)
        window_anchors[start : start + count] = (
            _sliding_minimum(ranks, n_candidates) & 0xFFFF
        ) + start

    start_limits = offsets[1:] - depth + 1
    is_boundary = np.append(run_start_mask(window_anchors), True)
    is_boundary[offsets[:-1]] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    within_text = (
        boundaries[:-1]
        < start_limits[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
    )
    run_starts = boundaries[:-1][within_text]
    anchors = window_anchors[run_starts].astype(np.int64)
    keys = hash_spans(data, anchors, anchors + anchor_length(depth))
    return Runs(run_starts, np.diff(boundaries)[within_text], anchors, keys)


def mark_duplicate_windows(data: np.ndarray, runs: Runs, depth: int) -> np.ndarray:
    """Return a byte mask marking the start of each window that also occurs in an earlier run."""
    runs = runs.where(np.argsort(runs.keys, kind="stable"))
    runs = runs.where(_non_singleton_mask(run_start_mask(runs.keys)))
    max_distances = runs.anchors - runs.firsts
    min_distances = max_distances - runs.sizes + 1
    is_duplicate = np.zeros(len(data), bool)
    # Equal windows start at the same distance from their anchor, so sort each distance separately.
    for distance in range(max_distances.max(initial=-1) + 1):
        run_indices = np.flatnonzero(
            (min_distances <= distance) & (distance <= max_distances)
        )
        is_group_start = run_start_mask(runs.keys[run_indices])
        is_shared = _non_singleton_mask(is_group_start)
        starts = runs.anchors[run_indices[is_shared]] - distance
        starts, is_group_start = sort_suffixes(
            data, starts, is_group_start[is_shared], depth
        )
        is_duplicate[starts[~is_group_start]] = True
    return is_duplicate


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, is_group_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group's suffixes by their first ``depth`` bytes, splitting it where they differ.

    ``is_group_start`` marks the first suffix of each group, in both the input and the result. The
    sort is stable, and each pass reorders only the groups that differ in the current digit.
    """
    permutation = np.arange(len(starts))
    is_group_start = is_group_start.copy()
    for column in _gather_digits(data, starts, depth).T:
        digits = column[permutation]
        if len(splits := np.flatnonzero(run_start_mask(digits) & ~is_group_start)):
            offsets = np.append(np.flatnonzero(is_group_start), len(is_group_start))
            groups = np.searchsorted(offsets, splits) - 1
            groups = groups[run_start_mask(groups)]
            sizes = offsets[groups + 1] - offsets[groups]
            indices = concat_ranges(offsets[groups], sizes)
            order = indices[
                np.lexsort((digits[indices].byteswap(), np.repeat(groups, sizes)))
            ]
            permutation[indices] = permutation[order]
            is_group_start[indices] |= run_start_mask(digits[order])
    return starts[permutation], is_group_start


def _gather_digits(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return one zero-padded row of digits per suffix.

    Gathering once up front is much cheaper than gathering on every pass.
    """
    windows = np.zeros((len(starts), depth + -depth % DIGIT_BYTES), np.uint8)
    windows[:, :depth] = sliding_window_view(data, depth)[starts]
    return windows.view("<u8")


def _non_singleton_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose group has more than one member."""
    return ~(is_group_start & np.roll(is_group_start, -1))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
