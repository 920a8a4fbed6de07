"""Vectorized, language-agnostic byte, word and line statistics for batches of texts."""

import numpy as np
import pyarrow as pa

from cuadre.llm import arrays
from cuadre.llm.hashing import hash_spans, hash_windows, find_nonzero_spans, word_spans

# Disjoint byte classes. Unlisted bytes are classified as symbols.
_BYTE_CLASSES = {
    "symbol": b"",
    "lower_case": bytes(range(ord("a"), ord("z") + 1)),
    "upper_case": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
    "space": b" \t\r",
    "line_break": b"\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "bracket": b"()[]{}<>",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_CLASS_OF_BYTE = np.array(
    [
        max(
            class_id * (byte in members)
            for class_id, members in enumerate(_BYTE_CLASSES.values())
        )
        for byte in range(256)
    ],
    np.uint8,
)

STATISTICS = (
    "bytes",
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "wordless_token_share",
    "capitalised_word_share",
    "stuttered_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "top_trigram_share",
    "lines",
    "mean_line_length",
    "sentence_line_share",
    "distinct_line_share",
    "top_line_share",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. Ratios with a zero denominator are 0."""
    data, offsets = arrays.flat(texts)
    bin_indices = np.repeat(
        np.arange(len(texts)) * len(_BYTE_CLASSES), np.diff(offsets)
    )
    bin_indices += _CLASS_OF_BYTE.take(data)
    class_counts = np.bincount(bin_indices, minlength=len(texts) * len(_BYTE_CLASSES))
    shares = class_counts.reshape(len(texts), -1).T / np.maximum(np.diff(offsets), 1)
    stats = {
        "bytes": np.diff(offsets),
        **{
            f"{name}_share": share
            for name, share in zip(_BYTE_CLASSES, shares, strict=True)
        },
        **_word_statistics(data, offsets),
        **_line_statistics(data, offsets),
    }
    return np.column_stack([stats[name] for name in STATISTICS]).astype(np.float32)


def _word_statistics(
    data: np.ndarray, text_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    starts, ends = word_spans(data, text_offsets)
    offsets = starts.searchsorted(text_offsets)
    lengths = ends - starts
    lead_bytes = data[starts]
    word_hashes = hash_spans(data, starts, ends)
    is_upper = (lead_bytes >= ord("A")) & (lead_bytes <= ord("Z"))
    is_letter = (
        is_upper
        | (lead_bytes >= ord("a")) & (lead_bytes <= ord("z"))
        | (lead_bytes >= 0x80)
    )
    trigram_counts = np.maximum(np.diff(offsets) - 2, 0)
    trigram_hashes = hash_windows(word_hashes, 3)[
        arrays.concat_ranges(offsets[:-1], trigram_counts)
    ]
    return {
        "words": np.diff(offsets),
        "mean_word_length": _segment_means(lengths, offsets),
        "short_word_share": _segment_means(is_letter & (lengths <= 3), offsets),
        "long_word_share": _segment_means(lengths > 20, offsets),
        "wordless_token_share": _segment_means(~is_letter, offsets),
        "capitalised_word_share": _segment_means(is_upper, offsets),
        "stuttered_word_share": _segment_means(
            ~arrays.run_start_mask(word_hashes, arrays.parent_row_indices(offsets)),
            offsets,
        ),
        **_diversity_statistics("word", word_hashes, offsets),
        **_diversity_statistics(
            "trigram", trigram_hashes, arrays.lengths_to_offsets(trigram_counts)
        ),
    }


def _line_statistics(
    data: np.ndarray, text_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    starts, ends = find_nonzero_spans(
        (data != ord("\n")) & (data != ord("\r")), text_offsets
    )
    offsets = starts.searchsorted(text_offsets)
    return {
        "lines": np.diff(offsets),
        "mean_line_length": _segment_means(ends - starts, offsets),
        "sentence_line_share": _segment_means(
            np.isin(data[ends - 1], list(b'.!?"')), offsets
        ),
        **_diversity_statistics("line", hash_spans(data, starts, ends), offsets),
    }


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(arrays.lengths_to_offsets(values)[offsets]) / np.maximum(
        np.diff(offsets), 1
    )


def _diversity_statistics(
    name: str, hashes: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each text's distinct count and top item frequency, as fractions of its item count."""
    sorted_keys = np.sort(
        arrays.parent_row_indices(offsets) << 40 | (hashes >> 24).view(np.int64)
    )
    run_offsets = arrays.run_offsets(sorted_keys)
    max_counts = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(max_counts, sorted_keys[run_offsets[:-1]] >> 40, np.diff(run_offsets))
    item_counts = np.maximum(np.diff(offsets), 1)
    return {
        f"distinct_{name}_share": np.diff(run_offsets.searchsorted(offsets))
        / item_counts,
        f"top_{name}_share": max_counts / item_counts,
    }
