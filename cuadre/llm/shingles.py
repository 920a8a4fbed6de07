"""Convert documents to sets of word shingles, ordered by ascending corpus frequency."""

from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm import arrays
from cuadre.llm.census import map_with_counts
from cuadre.llm.corpus import select_texts
from cuadre.llm.hashing import hash_spans, hash_windows, word_spans

# Prefixes are sized so that two similar, non-identical sets share this many prefix shingles.
PREFIX_OVERLAP = 2

_BYTES_PER_WORD = 6


def shingle_sets(docs: DataFrame, width: int, threshold_percent: int) -> DataFrame:
    """Return each row's ``doc_id`` and the ``size`` of its set of 64-bit shingle hashes.

    A set can only reach a similarity of ``threshold_percent`` if at least that percentage of its
    shingles also occur in other rows. The remaining columns are populated only for these
    candidates: a ``digest`` of the set, its ``shared`` shingles in ascending frequency order, and
    the corpus-wide ``frequencies`` of the shingles in its prefix.
    """
    return map_with_counts(
        select_texts(docs),
        identity=F.xxhash64("doc_id"),
        bytes_per_key=_BYTES_PER_WORD,
        analyse=lambda rows: _ShingleBlock(rows, width),
        finish=lambda block, counts: block.ordered(counts, threshold_percent),
        schema="doc_id bigint, size bigint, digest binary, shared array<bigint>, "
        "frequencies array<int>",
    )


class _ShingleBlock:
    """The distinct shingle hashes of each document in a block, sorted within each document."""

    def __init__(self, rows: pa.Table, width: int):
        texts = rows["text"]
        chunks = [
            _distinct_shingles(texts[row_slice], width)
            for row_slice in arrays.row_slices(texts)
        ]
        self.keys, self._sizes = map(np.concatenate, zip(*chunks, strict=True))
        self._doc_ids = rows["doc_id"]

    def ordered(self, counts: np.ndarray, threshold_percent: int) -> pa.Table:
        offsets = arrays.lengths_to_offsets(self._sizes)
        is_shared = counts > 1
        shared_sizes = np.diff(arrays.lengths_to_offsets(is_shared)[offsets])
        overlap_slack = shared_sizes - (self._sizes * threshold_percent + 99) // 100
        digests, shared, frequencies = ([None] * len(self._sizes) for _ in range(3))
        for row in np.flatnonzero((overlap_slack >= 0) & (self._sizes > 0)):
            doc_slice = slice(offsets[row], offsets[row + 1])
            frequency_order = np.argsort(counts[doc_slice], kind="stable")[
                -shared_sizes[row] :
            ]
            digests[row] = blake2b(self.keys[doc_slice], digest_size=16).digest()
            shared[row] = self.keys[doc_slice][frequency_order].view(np.int64)
            prefix = frequency_order[: overlap_slack[row] + PREFIX_OVERLAP]
            frequencies[row] = counts[doc_slice][prefix].astype(np.int32)
        return pa.table(
            {
                "doc_id": self._doc_ids,
                "size": self._sizes,
                "digest": pa.array(digests, pa.binary()),
                "shared": pa.array(shared, pa.list_(pa.int64())),
                "frequencies": pa.array(frequencies, pa.list_(pa.int32())),
            }
        )


def _distinct_shingles(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    data, text_offsets = arrays.flat(pc.ascii_lower(texts))
    starts, ends = word_spans(data, text_offsets)
    word_hashes = hash_spans(data, starts, ends)
    word_offsets = starts.searchsorted(text_offsets)
    # Zero-pad non-empty texts with fewer than ``width`` words so that they produce one shingle.
    lengths = np.diff(word_offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(word_offsets[1:], padding), 0)
    lengths = lengths + padding

    counts = np.maximum(lengths - width + 1, 0)
    shingles = hash_windows(word_hashes, width)[
        arrays.concat_ranges(arrays.lengths_to_offsets(lengths)[:-1], counts)
    ]
    offsets = arrays.lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_mask = arrays.run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], np.diff(
        arrays.lengths_to_offsets(distinct_mask)[offsets]
    )
