"""A bitmap membership filter for 64-bit hashes that is small enough to broadcast."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS_PER_HASH = 1024
_MAX_BITS = 2**27


@dataclass(frozen=True)
class HashFilter:
    """Single-hash Bloom filter with no false negatives and a false positive rate of about 0.1%.

    The bitmap is capped at 16 MB, so the false positive rate rises beyond 130,000 entries.
    """

    bitmap: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, capacity: int) -> "HashFilter":
        """Build a filter from a column containing up to ``capacity`` distinct hashes."""
        n_bits = min(_BITS_PER_HASH << capacity.bit_length(), _MAX_BITS)
        bit = F.pmod(column, F.lit(n_bits))
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (bit % 64).cast("int")
        )
        indices, values = (
            df.groupBy(F.shiftright(bit, 6)).agg(F.bit_or(mask)).toArrow().columns
        )
        words = np.zeros(n_bits // 64, "<i8")
        words[indices.to_numpy()] = values.to_numpy()
        return cls(words.view(np.uint8))

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes.view(np.int64) & (8 * len(self.bitmap) - 1)
        return (
            self.bitmap[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
        ).view(bool)
