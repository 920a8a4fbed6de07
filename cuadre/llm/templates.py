"""Normalize texts to token templates, replacing numbers, names and units with typed placeholders.

A token is a run of letters or a run of digits; case, whitespace and punctuation are ignored. In
scripts written without spaces, each character is a token.
"""

from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cuadre.llm import arrays
from cuadre.llm.hash_filter import HashFilter
from cuadre.llm.hashing import hash_spans, hash_windows, mix64, find_nonzero_spans


class TokenKind(IntEnum):
    """Token categories. Pronouns aren't independent placeholders; they change along with names."""

    WORD = 0
    PRONOUN = 1
    NUMBER = 2
    UNIT = 3
    NAME = 4


# English words with a fixed token kind, matched case-insensitively.
_WORDS_BY_KIND = {
    TokenKind.PRONOUN: "he she him her his hers himself herself",
    TokenKind.NUMBER: """
        zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
        fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
        ninety hundred thousand million billion dozen""",
    TokenKind.UNIT: """
        mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
        kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles mph kph
        mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
        ml l liter liters litre litres cup cups pint pints gallon gallons
        second seconds minute minutes hour hours day days week weeks month months year years
        cent cents dollar dollars euro euros yen usd eur gbp
        percent degree degrees celsius fahrenheit watt watts volt volts joule joules""",
}
_PLACEHOLDER_HASHES = mix64(np.arange(len(TokenKind), dtype=np.uint64))
# Half-open code point ranges, in ascending order.
_UNSPACED_SCRIPTS = (
    (0x0E00, 0x10A0),  # Thai, Lao, Tibetan, Myanmar
    (0x1780, 0x1800),  # Khmer
    (0x1950, 0x1AB0),  # Tai scripts, Buginese
    (0x1B00, 0x1B80),  # Balinese
    (0x2E80, 0xA4D0),  # Han, kana, Bopomofo, Yi
    (0xA980, 0xAAE0),  # Javanese, Cham, more Myanmar and Tai
    (0xF900, 0xFB00),  # Han compatibility forms
    (0xFF66, 0xFFA0),  # Half-width kana
    (0x1AFF0, 0x1B170),  # Rare kana
    (0x20000, 0x40000),  # Rare Han
)
_FULLWIDTH_PUNCTUATION = (
    (0xFF01, 0xFF10),
    (0xFF1A, 0xFF21),
    (0xFF3B, 0xFF41),
    (0xFF5B, 0xFF66),
)


class Tokens:
    """Token ``hashes``, per-text offsets (``bounds``), and numeral and capitalisation flags."""

    def __init__(self, texts: pa.Array):
        raw_data, raw_offsets = arrays.flat(texts)
        data, offsets = arrays.flat(
            pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
        )
        starts, ends = _token_spans(data, offsets)
        self.hashes = hash_spans(data, starts, ends)
        self.bounds = starts.searchsorted(offsets)
        self.is_numeral = (data[starts] >= ord("0")) & (data[starts] <= ord("9"))
        # Case folding changes the UTF-8 byte length of a few letters.
        if not np.array_equal(offsets, raw_offsets):
            starts, _ = _token_spans(raw_data, raw_offsets)
        self.is_capitalised = _is_upper_case(raw_data, starts)


@dataclass(frozen=True)
class Lexicon:
    """A benchmark's vocabulary: words seen in lower case (``ordinary``) and all words (``known``).

    A word is classified as a name if the benchmark always capitalises it, or if it is capitalised
    and out of vocabulary. A copy of a benchmark item therefore has the same template even if it is
    entirely in upper or lower case.
    """

    ordinary: HashFilter
    known: HashFilter

    def kinds_of(self, tokens: Tokens) -> np.ndarray:
        kinds = np.zeros(len(tokens.hashes), np.int8)
        is_name_candidate = tokens.is_capitalised | self.known.admits(tokens.hashes)
        kinds[is_name_candidate & ~self.ordinary.admits(tokens.hashes)] = TokenKind.NAME
        lookup_hashes, lookup_kinds = _word_kind_lookup()
        lookup_indices = pc.index_in(tokens.hashes, lookup_hashes)
        has_match = lookup_indices.is_valid().to_numpy(zero_copy_only=False)
        kinds[has_match] = lookup_kinds[lookup_indices.drop_null().to_numpy()]
        kinds[tokens.is_numeral] = TokenKind.NUMBER
        return kinds


def template_keys(hashes: np.ndarray, kinds: np.ndarray, width: int) -> np.ndarray:
    """Hash the template of the ``width``-token window starting at each token."""
    return hash_windows(
        np.where(kinds != TokenKind.WORD, _PLACEHOLDER_HASHES.take(kinds), hashes),
        width,
    )


def is_vague(kinds: np.ndarray, width: int) -> np.ndarray:
    """Flag windows that are mostly placeholders, whose templates would match any numeric table."""
    placeholder_cumsum = arrays.lengths_to_offsets(
        np.append(kinds != TokenKind.WORD, np.zeros(width - 1, bool))
    )
    return 2 * (placeholder_cumsum[width:] - placeholder_cumsum[:-width]) > width + 2


def search_keys(hashes: np.ndarray, kinds: np.ndarray, width: int) -> np.ndarray:
    """Like :func:`template_keys`, but hash the literal tokens of placeholder-heavy windows."""
    literal_keys = hash_windows(hashes, width)
    return np.where(
        is_vague(kinds, width), literal_keys, template_keys(hashes, kinds, width)
    )


def _token_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z")) | (
        data >= 0x80
    )
    # Exclude UTF-8 U+0080-00BF (Latin-1 symbols), U+2000-20BF (punctuation, currency), U+3000-303F.
    for lead_byte, max_second_byte, length in (
        (0xC2, 0xBF, 2),
        (0xE2, 0x82, 3),
        (0xE3, 0x80, 3),
    ):
        lead_indices = np.flatnonzero(data == lead_byte)
        is_letter[
            lead_indices[data[lead_indices + 1] <= max_second_byte, None]
            + np.arange(length)
        ] = False
    starts, ends, code_points = _decode_long_utf8_chars(data)
    is_letter[
        starts[_is_in_ranges(code_points, _FULLWIDTH_PUNCTUATION), None] + np.arange(3)
    ] = False
    is_unspaced_script = _is_in_ranges(code_points, _UNSPACED_SCRIPTS)
    boundaries = np.concatenate(
        [offsets, starts[is_unspaced_script], ends[is_unspaced_script]]
    )
    between_digits = 1 + np.flatnonzero(is_digit[:-2] & is_digit[2:])
    within_text = ~np.isin(between_digits, offsets) & ~np.isin(
        between_digits + 1, offsets
    )
    is_digit[
        between_digits[within_text & np.isin(data[between_digits], list(b".,"))]
    ] = True
    return find_nonzero_spans(
        is_letter.view(np.uint8) + 2 * is_digit.view(np.uint8), boundaries
    )


def _decode_long_utf8_chars(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offsets, end offsets and code points of 3- and 4-byte UTF-8 characters."""
    starts = np.flatnonzero(data >= 0xE0)
    lead_bytes, second_bytes, third_bytes = (
        data[starts + i].astype(np.int32) for i in range(3)
    )
    ends = starts + 3 + (lead_bytes >= 0xF0)
    code_points = (
        (lead_bytes & 0x0F) << 12 | (second_bytes & 0x3F) << 6 | third_bytes & 0x3F
    )
    return (
        starts,
        ends,
        np.where(
            lead_bytes >= 0xF0, code_points << 6 | data[ends - 1] & 0x3F, code_points
        ),
    )


def _is_in_ranges(
    code_points: np.ndarray, ranges: tuple[tuple[int, int], ...]
) -> np.ndarray:
    return np.ravel(ranges).searchsorted(code_points, "right") % 2 == 1


def _is_upper_case(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    lead_bytes = data[starts]
    is_upper = (lead_bytes >= ord("A")) & (lead_bytes <= ord("Z"))
    multibyte = np.flatnonzero(lead_bytes >= 0xC0)
    lengths = 2 + (lead_bytes[multibyte] >= 0xE0) + (lead_bytes[multibyte] >= 0xF0)
    letters = arrays.gather_spans(data, starts[multibyte], lengths).cast(pa.string())
    is_upper[multibyte] = pc.utf8_is_upper(letters).to_numpy(zero_copy_only=False)
    return is_upper


@cache
def _word_kind_lookup() -> tuple[pa.Array, np.ndarray]:
    tokens = Tokens(pa.array(_WORDS_BY_KIND.values()))
    return pa.array(tokens.hashes), np.repeat(
        list(_WORDS_BY_KIND), np.diff(tokens.bounds)
    )
