"""Extract rule-based PII matches and unlabeled PII candidates from text."""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import regex

# Every mention contains a digit, an at sign or a bracketed "at", so other texts can be skipped.
PREFILTER_PATTERN = r"[0-9@]|[\[({][Aa][Tt][\])}]"

# (*SKIP) prevents retrying from inside a failed run, which would take quadratic time.
_RULES = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"),
    "card": regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
KINDS = tuple(_RULES)

# Matches three identifier shapes: user@host addresses, digit groups and codes containing a digit.
_CANDIDATE_PATTERN = regex.compile(
    r"""
    (?<![\w.%+-]) (?:
        (?P<address> [\w.%+-]++ (?: @ | \ ?[\[({]at[\])}]\ ? ) [\w-]++
                     (?: (?: \. | \ ?[\[({]dot[\])}]\ ? ) [\w-]++ )*+ )
      | (?P<number>  (?> [0-9a-f]{1,4} (?: ::?[0-9a-f]{1,4} ){3,7}
                       | [+(]{0,2} [0-9]++ (?: [ ()./-]{1,2} [0-9]++ ){0,7} ) (?!\w) )
      | (?P<code>    (?= [a-z_-]*+[0-9] ) [a-z0-9]++ (?: [_-][a-z0-9]++ )*+ (?!\w) )
    )
    """,
    regex.VERBOSE | regex.IGNORECASE,
)
_SHAPE_BY_KIND = {
    "email": "address",
    "ip": "number",
    "card": "number",
    "phone": "number",
}
_MIN_CANDIDATE_LENGTH = 6

_CONTEXT_TOKEN_PATTERN = regex.compile(r"\w+|[^\w\s]")
_CONTEXT_CHARACTERS = 60


class Mention(NamedTuple):
    """A PII mention and its context ``patterns``. ``kind`` is null for an unlabeled candidate."""

    kind: str | None
    start: int
    end: int
    value: str
    patterns: list[str]


def find_mentions(text: str) -> list[Mention]:
    """Return all rule matches, plus the candidates that don't overlap any of them."""
    rule_matches = sorted(_find_rule_matches(text))
    starts = [start for start, _, _ in rule_matches]
    running_max_ends = [0, *accumulate((end for _, end, _ in rule_matches), max)]
    spans = [
        (kind, _SHAPE_BY_KIND[kind], start, end) for start, end, kind in rule_matches
    ]
    for match in _CANDIDATE_PATTERN.finditer(text):
        start, end = match.span()
        is_disjoint = running_max_ends[bisect_left(starts, end)] <= start
        if is_disjoint and end - start >= _MIN_CANDIDATE_LENGTH:
            spans.append((None, match.lastgroup, start, end))
    return [
        Mention(
            kind,
            start,
            end,
            text[start:end],
            _context_patterns(text, start, end, shape),
        )
        for kind, shape, start, end in spans
    ]


def _find_rule_matches(text: str) -> Iterator[tuple[int, int, str]]:
    for kind, rule in _RULES.items():
        for match in rule.finditer(text):
            if _is_valid(kind, match[0]):
                yield *match.span(), kind


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all((len(octet), octet) <= (3, "255") for octet in octets)
    digits = [int(character) for character in value if character.isdigit()]
    if kind == "card":
        doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0
    return kind != "phone" or 8 <= len(digits) <= 15


def _context_patterns(text: str, start: int, end: int, shape: str) -> list[str]:
    """Build context patterns from a mention's shape and surrounding tokens.

    The windows are the previous one to three tokens, the next two, and one token on each side.
    """
    left_tokens = _CONTEXT_TOKEN_PATTERN.findall(
        text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
    )
    right_tokens = _CONTEXT_TOKEN_PATTERN.findall(
        text[end : end + _CONTEXT_CHARACTERS].lower()
    )
    contexts = [(left_tokens[-count:], []) for count in (1, 2, 3)]
    contexts += [([], right_tokens[:2]), (left_tokens[-1:], right_tokens[:1])]
    return sorted(
        {
            " ".join([*left, f"<{shape}>", *right])
            for left, right in contexts
            if any(token.isalpha() for token in left + right)
        }
    )
