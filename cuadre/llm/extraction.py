"""Extract the main text of web pages using per-host wrapper induction.

Text that is constant across pages is the host's template, and the region with the most varying text
is the content. Comparing pages cannot distinguish rotating adverts or reader comments from an
article, and does not work for hosts with few pages, so elements that a page's own markup identifies
as boilerplate are removed first.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.arrays import rebatch_by_bytes
from cuadre.llm.page_tree import Block, Element, parse_page
from cuadre.llm.wrappers import PAGES_PER_TEXT, Slot, collapse_paragraphs
from cuadre.operators.lookup import Lookup
from cuadre.sources.scratch import materialize

_WRAPPER_SCHEMA = "host string, pages bigint, wrapper string"
_BATCH_BYTES = 2**20
# Maximum number of parsed wrappers cached per task.
_MAX_CACHED_HOSTS = 256
# Number of salt buckets used to partially merge a host's wrappers before the final merge.
_MERGE_SALT_BUCKETS = 16
# An element is treated as navigation if links make up more than this fraction of its text.
_LINK_DENSITY_THRESHOLD = 0.8
# Matches tags and names of elements whose header contains the article title, not the site title.
_ARTICLE_PATTERN = re.compile("article|main|post|entry|story")


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Return the page count (``pages``) and JSON ``wrapper`` for each ``host`` parsed from ``url``.

    Each host's layouts are merged into one tree. Every page is then aligned with that tree to count
    the distinct texts and pages per slot. Only page outlines are materialized and shuffled, never
    their text. The result does not depend on row order or partitioning.
    """

    def finalize_wrappers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches, "wrapper"):
            wrapper = Slot.from_json(row["wrapper"])
            wrapper.settle({stats["slot"]: stats for stats in row["counts"]})
            yield _to_record_batch(row["host"], row["pages"], wrapper)

    outlines = materialize(_build_outlines(pages))
    trees = Lookup(
        _merge_layouts(_build_layout_wrappers(outlines)), ["host"], rows_per_key="pages"
    )
    trees_with_counts = trees.facts.hint("merge").join(
        _slot_counts(trees.join(outlines)), "host"
    )
    return trees_with_counts.mapInArrow(finalize_wrappers, _WRAPPER_SCHEMA)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` (one block per line) for each row.

    If ``wrappers`` is not provided, it is induced from ``pages``. Every input row produces a
    result, including duplicates and rows with a null id. Null ``html`` yields empty text. Pages
    without a host or wrapper are extracted using only their own markup. Duplicate pages count once,
    so they never cause their article to be classified as template text.
    """

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse = lru_cache(maxsize=_MAX_CACHED_HOSTS)(Slot.from_json)
        for batch in rebatch_by_bytes(batches, "html", _BATCH_BYTES):
            pairs = zip(
                batch["html"].to_pylist(), batch["wrapper"].to_pylist(), strict=True
            )
            texts = [
                extract_page_text(markup, wrapper and parse(wrapper))
                for markup, wrapper in pairs
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    wrapper_lookup = Lookup(wrappers, ["host"], rows_per_key="pages")
    host_pages = pages.select(F.col("page_id").cast("bigint"), "url", _host(), _html())
    joined = wrapper_lookup.join(host_pages, "left").select(
        "page_id", "url", "html", "wrapper"
    )
    return joined.mapInArrow(extract_texts, "page_id bigint, url string, text string")


def extract_page_text(markup: str, wrapper: Slot | None = None) -> str:
    """Return a page's headline followed by the non-template blocks of its content region."""
    page = _preprocess_page(markup)
    slots = wrapper.slots_of(page) if wrapper else {}
    weights: dict[Element, float] = {}
    for element in reversed(list(page.walk())):
        slot = slots.get(element)
        if slot and slot.is_template:
            element.blocks = []
        # Use the host-wide average so that other text on the page doesn't outweigh a short article.
        if slot and element.blocks:
            own_weight = slot.chars / slot.pages
        else:
            own_weight = sum(
                len(block.text) - block.link_chars for block in element.blocks
            )
        weights[element] = own_weight + sum(
            weights[child] for child in element.children
        )

    region = _find_content_region(page, weights)
    blocks = sorted(_content_blocks(region))
    if blocks and not _headlines(region):
        blocks[:0] = [block for block in _headlines(page) if block < blocks[0]][-1:]
    return "\n".join(block.text for block in blocks)


def _build_outlines(pages: DataFrame) -> DataFrame:
    """Return a tree of hashes and the number of ``copies`` for each distinct page of a host."""

    def to_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "html", _BATCH_BYTES):
            trees = [
                Slot.of_page(_preprocess_page(markup))
                for markup in batch["html"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "host": batch["host"],
                    "source": [tree.source() for tree in trees],
                    "outline": [tree.to_json() for tree in trees],
                    "marks": [sorted(tree.marks()) for tree in trees],
                }
            )

    host_pages = pages.select(_host(), _html()).where(F.col("host") != "")
    schema = "host string, source bigint, outline string, marks array<bigint>"
    outlines = host_pages.mapInArrow(to_outlines, schema)
    return outlines.groupBy(outlines.columns).agg(F.count("*").alias("copies"))


def _build_layout_wrappers(outlines: DataFrame) -> DataFrame:
    """Build a wrapper for each distinct layout of a host."""

    def to_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "outline", _BATCH_BYTES):
            layouts = [
                Slot.from_json(row["outline"])
                .layout(set(row["recurring"] or ()))
                .to_json()
                for row in batch.to_pylist()
            ]
            yield batch.select(["host", "pages"]).append_column(
                "wrapper", pa.array(layouts)
            )

    marks = outlines.select("host", "source", F.explode("marks").alias("mark"))
    counts = marks.groupBy("host", "mark").agg(
        F.count_distinct("source").alias("sources")
    )
    frequent = Lookup(
        counts.where(F.col("sources") >= PAGES_PER_TEXT), ["host", "mark"], "sources"
    )
    recurring = frequent.join(marks, "left_semi").groupBy("host", "source")
    recurring = recurring.agg(F.collect_set("mark").alias("recurring"))
    pages = outlines.select("host", "source", "outline", F.col("copies").alias("pages"))
    pages = pages.join(recurring.hint("merge"), ["host", "source"], "left")
    layouts = pages.mapInArrow(to_layouts, _WRAPPER_SCHEMA)
    return layouts.groupBy("host", "wrapper").agg(F.sum("pages").alias("pages"))


def _merge_layouts(layouts: DataFrame) -> DataFrame:
    """Merge layouts in a deterministic order to produce one wrapper per host."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for host, rows in groupby(_rows(batches, "wrapper"), itemgetter("host")):
            first = next(rows)
            page_count = first["pages"]
            wrapper = Slot.from_json(first["wrapper"])
            for row in rows:
                page_count += row["pages"]
                wrapper.absorb(Slot.from_json(row["wrapper"]))
            yield _to_record_batch(host, page_count, wrapper)

    def merge_by(wrappers: DataFrame, *keys: Column | str) -> DataFrame:
        partitioned = wrappers.repartition(*keys).sortWithinPartitions(
            "host", F.desc("pages"), "wrapper"
        )
        return partitioned.mapInArrow(merge_partition, _WRAPPER_SCHEMA)

    per_salt = merge_by(
        layouts, "host", F.pmod(F.xxhash64("wrapper"), F.lit(_MERGE_SALT_BUCKETS))
    )
    return merge_by(per_salt, "host")


def _slot_counts(outlines: DataFrame) -> DataFrame:
    """Aggregate per-slot ``counts`` for each host from outlines joined with their ``wrapper``."""
    columns = ["host", "source", "copies", "slot", "chars", "text"]

    def align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=_MAX_CACHED_HOSTS)
        def parse_wrapper(wrapper_json: str) -> tuple[Slot, dict[Slot, int]]:
            wrapper = Slot.from_json(wrapper_json)
            return wrapper, {
                slot: slot_id for slot_id, slot in enumerate(wrapper.walk())
            }

        for batch in rebatch_by_bytes(batches, "wrapper", _BATCH_BYTES):
            slot_rows = []
            for row in batch.to_pylist():
                wrapper, slot_ids = parse_wrapper(row["wrapper"])
                page_fields = row["host"], row["source"], row["copies"]
                for slot, node in wrapper.aligned(Slot.from_json(row["outline"])):
                    slot_rows.append(
                        (*page_fields, slot_ids[slot], node.chars, *node.texts)
                    )
            yield pa.record_batch(
                list(map(pa.array, zip(*slot_rows, strict=True))), columns
            )

    aligned = outlines.drop("marks", "pages").mapInArrow(
        align_pages,
        "host string, source bigint, copies bigint, slot bigint, chars bigint, text bigint",
    )
    counts = {
        "pages": F.sum("copies"),
        "chars": F.sum(F.col("chars") * F.col("copies")),
        "texts": F.count_distinct("text"),
        "sources": F.count_distinct("source"),
    }
    slots = aligned.groupBy("host", "slot").agg(
        *(agg.alias(name) for name, agg in counts.items())
    )
    return slots.groupBy("host").agg(
        F.collect_list(F.struct("slot", *counts)).alias("counts")
    )


def _preprocess_page(markup: str) -> Element:
    """Parse a page, remove boilerplate and collapse paragraphs to prepare it for alignment."""
    page = parse_page(markup)
    _drop_boilerplate(page, _count_chars(page), in_article=False)
    collapse_paragraphs(page)
    return page


def _drop_boilerplate(element: Element, page_chars: int, in_article: bool) -> None:
    content_children = []
    for child in element.children:
        if not child.is_furniture or _is_page_container(child, page_chars):
            _drop_boilerplate(
                child,
                page_chars,
                in_article or bool(_ARTICLE_PATTERN.search(child.label)),
            )
            content_children.append(child)
        elif in_article:
            content_children += [node for node in child.walk() if node.tag == "h1"]
    element.children = content_children


def _is_page_container(element: Element, page_chars: int) -> bool:
    """Return whether an element that looks like boilerplate contains the main content.

    Some sites wrap the whole page, including the article, in a form or a "sidebar layout".
    """
    tags = {node.tag for node in element.walk()}
    contains_article = (
        "h1" in tags and "p" in tags and 2 * _count_chars(element) > page_chars
    )
    return "main" in tags or contains_article and element.tag != "header"


def _find_content_region(page: Element, weights: dict[Element, float]) -> Element:
    """Return the main ``article``, or else the innermost element that outweighs its siblings."""
    main_elements = [
        element for element in weights if element.tag == "main" and weights[element]
    ]
    region = max(main_elements, key=weights.get, default=page)
    articles = [element for element in region.walk() if element.tag == "article"]
    if titled := [article for article in articles if _headlines(article)]:
        return max(titled, key=weights.get)
    while region.tag != "article" and region.children:
        titled = [
            child for child in region.children if child.children and _headlines(child)
        ]
        titled = [child for child in titled if 4 * weights[child] > weights[region]]
        best = max(titled or region.children, key=weights.get)
        siblings = [
            child for child in region.children if child is not best and weights[child]
        ]
        # Sibling paragraphs or sections with the same label mean `best` is only part of the article.
        is_fragment = any(
            sibling.tag == "p" or sibling.label == best.label not in ("div", "td", "tr")
            for sibling in siblings
        )
        is_dominant = titled or 5 * weights[best] > 3 * weights[region]
        if not is_dominant or is_fragment and not titled:
            break
        region = best
    return region


def _content_blocks(region: Element) -> list[Block]:
    blocks = list(region.blocks)
    for child in region.children:
        child_blocks = _content_blocks(child)
        link_chars = sum(block.link_chars for block in child_blocks)
        is_link_dense = link_chars > _LINK_DENSITY_THRESHOLD * sum(
            len(block.text) for block in child_blocks
        )
        if not (is_link_dense and child.tag in ("div", "ol", "section", "ul")):
            blocks += child_blocks
    return blocks


def _headlines(element: Element) -> list[Block]:
    return [
        block for node in element.walk() if node.tag == "h1" for block in node.blocks
    ]


def _count_chars(element: Element) -> int:
    return sum(len(block.text) for node in element.walk() for block in node.blocks)


def _host() -> Column:
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), pattern, 1)).alias(
        "host"
    )


def _html() -> Column:
    return F.make_valid_utf8(F.coalesce("html", F.lit(""))).alias("html")


def _rows(batches: Iterator[pa.RecordBatch], large_column: str) -> Iterator[dict]:
    for batch in rebatch_by_bytes(batches, large_column, _BATCH_BYTES):
        yield from batch.to_pylist()


def _to_record_batch(host: str, page_count: int, wrapper: Slot) -> pa.RecordBatch:
    return pa.record_batch(
        {"host": [host], "pages": [page_count], "wrapper": [wrapper.to_json()]}
    )
