"""Static range asymmetric numeral system (rANS) codec for a block of token ids.

See Duda, "Asymmetric numeral systems" (2013) and Giesen, "Interleaved entropy coders" (2014). Token
``i`` of a block belongs to lane ``i mod n_lanes``. Each lane has a 64-bit state, all lanes share
one stream of 32-bit words, and each vectorized NumPy step advances all of them.
"""

import zlib
from functools import cached_property
from typing import NamedTuple

import numpy as np

from cuadre.errors import CuadreError

_STATE_LOWER_BOUND = 2**31
_MAX_LANES = 1024
_STEPS_PER_CHECKPOINT = 512


class CorruptBlockError(CuadreError, ValueError):
    """Raised when a block doesn't decode to the token ids that were written."""


class Checkpoint(NamedTuple):
    """A decoder seek point: lane states, next word offset, and expected token count and CRC-32."""

    states: bytes
    word: int
    n_tokens: int
    crc32: int


class FrequencyTable:
    """Token frequencies normalized to ``2 ** bits`` slots. Zero-frequency ids can't be encoded."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, np.uint64)
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies
        self.bits = int(self.frequencies.sum()).bit_length() - 1

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Allocate one slot to each observed id, and the rest in proportion to the counts."""
        n_slots = 2 ** (len(counts).bit_length() + 4)
        remaining_slots = n_slots - np.count_nonzero(counts)
        frequencies = (counts > 0) + (
            counts / max(counts.sum(), 1) * remaining_slots
        ).astype(np.int64)
        frequencies[counts.argmax()] += n_slots - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        vocab_size = len(self.frequencies)
        ids = np.arange(vocab_size, dtype=np.min_scalar_type(vocab_size))
        return np.repeat(ids, self.frequencies.view(np.int64))


def encode(ids: np.ndarray, table: FrequencyTable) -> tuple[bytes, list[Checkpoint]]:
    """Encode a block into a word stream and checkpoints, processing the ids in reverse order."""
    n_lanes = min(len(ids) // _STEPS_PER_CHECKPOINT + 1, _MAX_LANES)
    states = np.full(n_lanes, _STATE_LOWER_BOUND, "<u8")
    checkpoint_interval = n_lanes * _STEPS_PER_CHECKPOINT
    words, n_words, checkpoints = [], 0, []
    for start in reversed(range(0, len(ids), n_lanes)):
        step_ids = ids[start : start + n_lanes].astype(np.intp)
        active_states = states[: len(step_ids)]
        frequencies = table.frequencies[step_ids]
        if not frequencies.all():
            raise ValueError("the frequency table has no slot for an id of this block")
        renorm_lanes = np.flatnonzero(active_states >= frequencies << (63 - table.bits))
        words.append(active_states[renorm_lanes].astype("<u4").tobytes())
        n_words += len(renorm_lanes)
        active_states[renorm_lanes] >>= 32
        quotients = active_states // frequencies
        active_states += (
            quotients * (2**table.bits - frequencies) + table.first_slots[step_ids]
        )
        if start % checkpoint_interval == 0:
            segment = ids[start : start + checkpoint_interval].astype("<u4")
            checkpoint = Checkpoint(
                states.tobytes(), -n_words, len(segment), zlib.crc32(segment)
            )
            checkpoints.append(checkpoint)
    rebased_checkpoints = [
        ckpt._replace(word=ckpt.word + n_words) for ckpt in reversed(checkpoints)
    ]
    return b"".join(reversed(words)), rebased_checkpoints


def decode(stream: bytes, checkpoint: Checkpoint, table: FrequencyTable) -> np.ndarray:
    """Decode the token ids from one checkpoint up to the next and verify their checksum."""
    words = np.frombuffer(stream, "<u4", len(stream) // 4)[checkpoint.word :]
    states = np.frombuffer(checkpoint.states, "<u8").copy()
    ids = np.empty(checkpoint.n_tokens, "<u4")
    for start in range(0, len(ids), len(states)):
        active_states = states[: len(ids) - start]
        slots = active_states & (2**table.bits - 1)
        step_ids = table.id_of_slot[slots.view(np.int64)].astype(np.intp)
        ids[start : start + len(step_ids)] = step_ids
        active_states >>= table.bits
        active_states *= table.frequencies[step_ids]
        active_states += slots - table.first_slots[step_ids]
        renorm_lanes = np.flatnonzero(active_states < _STATE_LOWER_BOUND)
        if len(renorm_lanes) > len(words):
            raise CorruptBlockError("a token block is damaged: it ends too early")
        active_states[renorm_lanes] = (
            active_states[renorm_lanes] << 32 | words[: len(renorm_lanes)]
        )
        words = words[len(renorm_lanes) :]
    if zlib.crc32(ids) != checkpoint.crc32:
        raise CorruptBlockError("a token block is damaged: its checksum doesn't match")
    return ids
