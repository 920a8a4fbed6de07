"""Tokenize text into a binary column of token ids packed as little-endian unsigned integers."""

import json
import os
import re
import threading
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cuadre.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flat,
    rebatch_by_bytes,
)
from cuadre.llm.corpus import select_utf8_texts
from cuadre.llm.hashing import hash_spans
from cuadre.llm.memory import release_unused_memory

_BATCH_BYTES = 2**20
# Workers cache the tokenizer across tasks and unload it after this idle timeout.
_IDLE_SECONDS = 5

# Normalizer and pre-tokenizer configs of word-level BPE tokenizers. They drop whitespace and never
# match across it, so encoding a text is equivalent to concatenating the token ids of its words.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Words made of Latin-1 letters, for which normalization only lowercases.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Punctuation that can't be the end of a special token.
_TRAILING_PUNCTUATION = punctuation.replace(">", "")


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` file and the end-of-document token id.

    The file must exist on every node. A relative ``path`` is resolved against that node's
    ``TOKENIZER_DIR`` environment variable. If ``specials_as_text`` is set, special token strings
    in the input are encoded as ordinary text.
    """

    path: str
    end_id: int
    specials_as_text: bool = False

    @property
    def size(self) -> int:
        return max(self._encoder.size, self.end_id + 1)

    @property
    def dtype(self) -> str:
        """The narrowest dtype that fits every token id."""
        return _token_id_dtype(self.size)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, with ``end_id`` appended to each text."""
        ids, offsets = self._encoder.encode(texts)
        terminated_ids = np.insert(
            ids.astype(self.dtype, copy=False), offsets[1:], self.end_id
        )
        return terminated_ids, offsets + np.arange(len(offsets))

    @property
    def _encoder(self) -> "_Encoder":
        path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), self.path)
        return _load_encoder(path, self.specials_as_text)


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document into ``doc_id``, ``n_tokens`` and ``ids``.

    The ids are packed as ``vocabulary.dtype`` and include the end-of-document token.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            ids, offsets = vocabulary.encode(batch["text"])
            columns = [batch["doc_id"], np.diff(offsets), to_binary_array(ids, offsets)]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids"])
        _unload_when_idle()

    return select_utf8_texts(docs).mapInArrow(
        encode_batches, "doc_id bigint, n_tokens bigint, ids binary"
    )


def _token_id_dtype(vocab_size: int) -> str:
    return "<u2" if vocab_size <= 2**16 else "<u4"


@lru_cache(maxsize=1)
def _load_encoder(path: str, specials_as_text: bool) -> "_Encoder":
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_word_level = (
        _get_step_config(tokenizer.normalizer).get("normalizers") == _WORD_NORMALIZERS
        and _get_step_config(tokenizer.pre_tokenizer).get("pretokenizers")
        == _WORD_SPLITTERS
        and all(re.fullmatch(r"<\S+>", token.content) for token in added_tokens)
    )
    release_unused_memory()
    return _CachedWordEncoder(tokenizer) if is_word_level else _Encoder(tokenizer)


def _get_step_config(step) -> dict:
    return json.loads(step.__getstate__()) if step is not None else {}


def _unload_when_idle() -> None:
    cache_stats = _load_encoder.cache_info()

    def unload() -> None:
        if _load_encoder.cache_info() == cache_stats:
            _load_encoder.cache_clear()
            release_unused_memory()

    release_unused_memory()
    timer = threading.Timer(_IDLE_SECONDS, unload)
    timer.daemon = True
    timer.start()


class _Encoder:
    """Generic encoder that applies any tokenizer to whole texts."""

    def __init__(self, tokenizer: Tokenizer):
        self.size = tokenizer.get_vocab_size()
        self._tokenizer = tokenizer
        self._dtype = _token_id_dtype(self.size)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = [], [0]
        for text in texts.to_numpy(zero_copy_only=False):
            ids += self._ids(text)
            offsets.append(len(ids))
        return np.array(ids, self._dtype), np.array(offsets)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class _CachedWordEncoder(_Encoder):
    """Encoder for word-level tokenizers that caches the token ids of each word.

    The cache is a fixed-size hash table that is cleared when full. Lookups compare the cached
    bytes with the word, so a hash collision is treated as a cache miss.
    """

    _SLOT_BITS = 22
    _MAX_WORDS = 2**21
    _MAX_BYTES = 2**25

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._merge = tokenizer.model.tokenize
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._byte_spelling = {
            code: pre_tokenize(chr(code))[0][0] for code in range(0xDF, 0x100)
        }
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        parts, word_part_offsets = _split_trailing_punctuation(words.dictionary)
        part_ids, part_offsets = flat(self._look_up(parts), self._dtype)
        word_ids = to_binary_array(part_ids, part_offsets[word_part_offsets])
        ids, word_offsets = flat(word_ids.take(words.indices), self._dtype)
        return (
            ids,
            word_offsets[lengths_to_offsets(word_lists.value_lengths().to_numpy())],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        data, offsets = flat(words)
        slots = hash_spans(data, offsets[:-1], offsets[1:]) >> (64 - self._SLOT_BITS)
        entries = self._entries[slots]
        is_miss = pc.not_equal(self._words.take(entries), words.cast(pa.binary()))
        misses = words.filter(is_miss).dictionary_encode()
        new_ids = to_binary_array(*super().encode(misses.dictionary))
        ids = pc.replace_with_mask(
            self._word_ids.take(entries), is_miss, new_ids.take(misses.indices)
        )
        if self._words.has_room(misses.dictionary) and self._word_ids.has_room(new_ids):
            new_slots = slots[is_miss.to_numpy(zero_copy_only=False)]
            self._entries[new_slots] = self._words.append(misses.dictionary)[
                misses.indices
            ]
            self._word_ids.append(new_ids)
        else:
            self._forget()
        return ids

    def _ids(self, text: str) -> list[int]:
        if not _PLAIN_WORD.fullmatch(text):
            return super()._ids(text)
        normalized = (
            text.lower()
            if text.isascii()
            else text.lower().translate(self._byte_spelling)
        )
        return [token.id for token in self._merge(normalized)]

    def _forget(self) -> None:
        self._entries = np.zeros(2**self._SLOT_BITS, np.int32)
        self._words = _StringPool(self._MAX_WORDS, self._MAX_BYTES)
        self._word_ids = _StringPool(self._MAX_WORDS, self._MAX_BYTES)


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split off trailing punctuation after a letter, as the tokenizer would, for fewer cache misses.

    Returns the parts and each word's offsets into them.
    """
    data, offsets = flat(words)
    split_points = (
        offsets[:-1]
        + pc.binary_length(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)).to_numpy()
    )
    candidates = np.flatnonzero(
        (offsets[:-1] < split_points) & (split_points < offsets[1:])
    )
    last_chars = data[split_points[candidates] - 1] | 0x20
    to_split = candidates[(last_chars >= ord("a")) & (last_chars <= ord("z"))]
    parts = to_binary_array(
        data, np.insert(offsets, to_split + 1, split_points[to_split])
    )
    return parts.cast(pa.string()), lengths_to_offsets(
        1 + np.bincount(to_split, minlength=len(words))
    )


class _StringPool:
    """Append-only pool of byte strings in fixed-size buffers. Index 0 is the empty string."""

    def __init__(self, max_count: int, max_bytes: int):
        self._data = np.empty(max_bytes, np.uint8)
        self._offsets = np.zeros(max_count + 1, np.int32)
        self._count = 1

    def has_room(self, strings: pa.Array) -> bool:
        free_bytes = len(self._data) - int(self._offsets[self._count])
        return (
            self._count + len(strings) < len(self._offsets)
            and strings.nbytes <= free_bytes
        )

    def append(self, strings: pa.Array) -> np.ndarray:
        """Append strings to the pool and return their indices."""
        data, offsets = flat(strings)
        indices = self._count + np.arange(len(strings))
        used_bytes = self._offsets[self._count]
        self._data[used_bytes : used_bytes + len(data)] = data
        self._offsets[indices + 1] = used_bytes + offsets[1:]
        self._count += len(strings)
        return indices

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self._count, buffers).take(indices)
