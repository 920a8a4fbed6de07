"""Wrapper induction: merge a host's page trees and track how content varies at each node.

Trees are aligned by simple tree matching (Yang, "Identifying syntactic differences between two
programs", 1991) and merged as in Zhai and Liu, "Web data extraction based on partial tree
alignment" (2005). Wrappers use the same structure and merge logic regardless of page count.
"""

import json
from collections import defaultdict
from collections.abc import Container, Iterator, Mapping
from dataclasses import dataclass
from hashlib import blake2b
from itertools import groupby

import numpy as np

from cuadre.llm.arrays import lengths_to_offsets, parent_row_indices
from cuadre.llm.page_tree import Element

# Minimum ratio of distinct pages to distinct texts for a slot to be part of the template.
PAGES_PER_TEXT = 4
# From this many child pairs on, the vectorized matcher is faster and gives the same result.
_PAIRS_FOR_ARRAYS = 400
_PROSE_TAGS = frozenset("p h2 h3 h4 h5 h6 blockquote pre li".split())

_Alignment = list[tuple[int, int, "_Alignment"]]


@dataclass(slots=True, eq=False)
class Slot:
    """A wrapper node found on ``pages`` pages, with ``chars`` non-link characters in total.

    ``path`` is a hash of the labels from the root, and ``texts`` holds hashes of its own texts.
    The hashes are used for tree alignment; template detection uses separately aggregated counts.
    """

    label: str
    path: int
    pages: int
    chars: int
    texts: set[int]
    children: list["Slot"]
    is_template: bool = False

    @classmethod
    def of_page(cls, page: Element, parent_path: int = 0) -> "Slot":
        path = _hash(parent_path, page.label)
        chars = sum(len(block.text) - block.link_chars for block in page.blocks)
        text_hash = _hash(*(block.text for block in page.blocks))
        children = [cls.of_page(child, path) for child in page.children]
        return cls(page.label, path, 1, chars, {text_hash}, children)

    @classmethod
    def from_json(cls, text: str) -> "Slot":
        def deserialize(
            label, path, pages, chars, texts, children, is_template
        ) -> Slot:
            children = [deserialize(*child) for child in children]
            return cls(label, path, pages, chars, set(texts), children, is_template)

        return deserialize(*json.loads(text))

    def to_json(self) -> str:
        def serialize(slot: Slot) -> list:
            fields = [slot.label, slot.path, slot.pages, slot.chars, sorted(slot.texts)]
            return [
                *fields,
                [serialize(child) for child in slot.children],
                slot.is_template,
            ]

        return json.dumps(serialize(self), separators=(",", ":"))

    def source(self) -> int:
        """Return a hash of all text on the page, which is identical for duplicate pages."""
        return _hash(*(text_hash for slot in self.walk() for text_hash in slot.texts))

    def marks(self) -> set[int]:
        """Return a fingerprint per path and per (path, text) pair, for comparison across pages."""
        return {
            slot.path ^ text_hash
            for slot in self.walk()
            for text_hash in (0, *slot.texts)
        }

    def layout(self, recurring: Container[int]) -> "Slot":
        """Prune a page tree to the fingerprints frequent enough on its host to be template candidates.

        Nodes with recurring text also get their path hash, so variants of a notice share a hash.
        """
        texts = {
            text_hash for text_hash in self.texts if self.path ^ text_hash in recurring
        }
        children = [
            child.layout(recurring)
            for child in self.children
            if child.path in recurring
        ]
        return Slot(
            self.label, self.path, 1, 0, texts and texts | {self.path}, children
        )

    def absorb(self, other: "Slot") -> None:
        """Merge another wrapper of the same host into this one."""
        self._merge(other, match_trees(self, other)[1])

    def settle(self, counts: Mapping[int, Mapping[str, int]]) -> None:
        """Update slot statistics from aggregated counts and flag the template slots.

        ``counts`` maps each used slot's index in :meth:`walk` order to its ``pages`` and ``chars``
        totals and its distinct ``texts`` and ``sources`` counts.
        """
        parent_pages = {self: 0}
        for index, slot in enumerate(self.walk()):
            slot.pages = 0
            if stats := counts.get(index):
                slot.pages, slot.chars = stats["pages"], stats["chars"]
                is_constant = PAGES_PER_TEXT * stats["texts"] <= stats["sources"]
                slot.is_template = is_constant and 2 * slot.pages >= parent_pages[slot]
            parent_pages.update(dict.fromkeys(slot.children, slot.pages))

    def aligned(self, other: "Slot") -> Iterator[tuple["Slot", "Slot"]]:
        """Align this tree with ``other`` and yield each matched (slot, node) pair."""
        stack = [(self, other, match_trees(self, other)[1])]
        while stack:
            slot, node, pairs = stack.pop()
            yield slot, node
            stack += [
                (slot.children[i], node.children[j], child_pairs)
                for i, j, child_pairs in pairs
            ]

    def slots_of(self, page: Element) -> dict[Element, "Slot"]:
        """Map page elements to their aligned slots, skipping unused slots."""
        tree = Slot.of_page(page)
        elements = dict(zip(tree.walk(), page.walk(), strict=True))
        return {elements[node]: slot for slot, node in self.aligned(tree) if slot.pages}

    def walk(self) -> Iterator["Slot"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def _merge(self, other: "Slot", alignment: _Alignment) -> None:
        self.pages += other.pages
        self.texts |= other.texts
        children, next_i, next_j = [], 0, 0
        for i, j, child_pairs in alignment:
            self.children[i]._merge(other.children[j], child_pairs)
            children += other.children[next_j:j] + self.children[next_i : i + 1]
            next_i, next_j = i + 1, j + 1
        self.children = children + self.children[next_i:] + other.children[next_j:]


def match_trees(first: Slot, second: Slot) -> tuple[int, _Alignment]:
    """Return the score and child alignment of the best matching that preserves depth and order.

    Nodes can match if their labels are equal. Each pair scores 2, plus up to 2 for shared hashes.
    """
    root_score = 2 + min(len(first.texts & second.texts), 2)
    if not first.children or not second.children:
        return root_score, []
    if len(first.children) * len(second.children) >= _PAIRS_FOR_ARRAYS:
        score, pairs = _match_child_lists(first.children, second.children)
        return root_score + score, pairs
    # DP row: for each prefix of second.children, the best score and its pairs as a linked list.
    prev_row = [(0, None)] * (len(second.children) + 1)
    for i, child in enumerate(first.children):
        curr_row = [(0, None)]
        for j, other in enumerate(second.children):
            best = (
                prev_row[j + 1]
                if prev_row[j + 1][0] >= curr_row[-1][0]
                else curr_row[-1]
            )
            if child.label == other.label:
                score, child_pairs = match_trees(child, other)
                if prev_row[j][0] + score > best[0]:
                    best = prev_row[j][0] + score, ((i, j, child_pairs), prev_row[j][1])
            curr_row.append(best)
        prev_row = curr_row
    (score, head), pairs = prev_row[-1], []
    while head:
        pair, head = head
        pairs.append(pair)
    return root_score + score, pairs[::-1]


def _match_child_lists(
    children: list[Slot], others: list[Slot]
) -> tuple[int, _Alignment]:
    """Match two child lists by dynamic programming, vectorized over each row of the table."""
    batch = _TreeBatch(others)
    prev_row = np.zeros(len(others) + 1, np.int64)
    traceback_bits = []
    for child in children:
        curr_row = np.maximum.accumulate(
            np.maximum(prev_row[1:], prev_row[:-1] + batch.scores(child))
        )
        # Traceback needs two bits per cell: whether it beats the cell above and the one to its left.
        traceback_bits.append(
            np.packbits(
                [curr_row > prev_row[1:], np.diff(curr_row, prepend=0) > 0], axis=1
            )
        )
        prev_row[1:] = curr_row
    pairs, j = [], len(others)
    for i in reversed(range(len(children))):
        beats_above, beats_left = np.unpackbits(traceback_bits[i], axis=1)
        while j and beats_above[j - 1]:
            j -= 1
            if beats_left[j]:
                pairs.append((i, j, match_trees(children[i], others[j])[1]))
                break
    return int(prev_row[-1]), pairs[::-1]


class _TreeBatch:
    """A batch of trees indexed for vectorized scoring against another tree."""

    def __init__(self, trees: list[Slot]):
        self._size = len(trees)
        indices_by_key = defaultdict(list)
        for index, tree in enumerate(trees):
            for key in (tree.label, *tree.texts):
                indices_by_key[key].append(index)
        self._places = {
            key: np.array(indices) for key, indices in indices_by_key.items()
        }
        offsets = lengths_to_offsets([len(tree.children) for tree in trees])
        self._parents = np.flatnonzero(np.diff(offsets))
        self._firsts, self._lasts = (
            offsets[self._parents],
            offsets[self._parents + 1] - 1,
        )
        # Adding an increasing per-tree offset resets the cumulative maximum at each tree's first child.
        self._lift = parent_row_indices(offsets) << 32
        children = [child for tree in trees for child in tree.children]
        self._below = _TreeBatch(children) if children else None

    def scores(self, slot: Slot) -> np.ndarray:
        """Return each tree's :func:`match_trees` score against ``slot``, or 0 if the labels differ."""
        scores = np.zeros(self._size, np.int64)
        if (label_matches := self._places.get(slot.label)) is None:
            return scores
        bonus = np.zeros_like(scores)
        for text_hash in self._places.keys() & slot.texts:
            bonus[self._places[text_hash]] += 1
        np.minimum(bonus, 2, out=bonus)
        if slot.children and self._below:
            best = np.zeros_like(self._lift)
            for child in slot.children:
                diagonal = np.append(0, best[:-1])
                diagonal[self._firsts] = 0
                best = np.maximum(best, diagonal + self._below.scores(child))
                best = np.maximum.accumulate(best + self._lift) - self._lift
            bonus[self._parents] += best[self._lasts]
        scores[label_matches] = 2 + bonus[label_matches]
        return scores


def collapse_paragraphs(page: Element) -> None:
    """Collapse each run of plain paragraphs into first, merged middle and last elements, in place.

    This aligns articles of any length while a boilerplate first or last line keeps its own slot.
    """
    for element in page.walk():
        collapsed = []
        for is_prose, run in groupby(element.children, _is_prose):
            run = list(run)
            if is_prose:
                segments = {
                    "first": run[:1],
                    "between": run[1:-1],
                    "last": run[1:][-1:],
                }
                run = [
                    Element(
                        "p",
                        position,
                        blocks=[block for part in parts for block in part.blocks],
                    )
                    for position, parts in segments.items()
                    if parts
                ]
            collapsed += run
        element.children = collapsed


def _hash(*parts: int | str) -> int:
    digest = blake2b("\n".join(map(str, parts)).encode(), digest_size=8).digest()
    return int.from_bytes(digest, signed=True)


def _is_prose(element: Element) -> bool:
    return element.label in _PROSE_TAGS and not element.children
