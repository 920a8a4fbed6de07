"""Vectorised 64-bit hashing of words and n-grams over batches of texts."""

import numpy as np

from cuadre.llm.arrays import lengths_to_offsets, concat_ranges, unaligned_view

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span of ``data`` in 8-byte chunks."""
    uint64_view = unaligned_view(np.append(data, np.zeros(8, np.uint8)), "<u8")

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(chunks + remaining.view(np.uint64) * _GOLDEN_GAMMA)

    hashes = hash_chunks(starts, ends - starts)
    if len(long_spans := np.flatnonzero(ends - starts > 8)):
        n_extra = (ends[long_spans] - starts[long_spans] - 1) >> 3
        offsets = np.repeat(starts[long_spans], n_extra) + 8 * concat_ranges(
            np.ones_like(n_extra), n_extra
        )
        chunk_hashes = hash_chunks(
            offsets, np.repeat(ends[long_spans], n_extra) - offsets
        )
        hashes[long_spans] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(n_extra)[:-1]
        )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes at each position, zero-padding past the end."""
    window_hashes = hashes.copy()
    for offset in range(1, width):
        window_hashes *= _GOLDEN_GAMMA
        window_hashes[:-offset] += hashes[offset:]
    return window_hashes


def find_nonzero_spans(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of equal non-zero values, split at ``bounds``."""
    is_boundary = np.empty(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    is_boundary[bounds] = True
    run_offsets = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(values[run_offsets[:-1]] != 0)
    return run_offsets[nonzero_runs], run_offsets[nonzero_runs + 1]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of words split on ASCII whitespace (space, U+0009 to U+000D)."""
    return find_nonzero_spans((data != 0x20) & ((data < 0x09) | (data > 0x0D)), bounds)
