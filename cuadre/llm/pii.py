"""Detect PII with rules, then find more using context patterns learned from the rule matches.

Bootstrapping follows Agichtein and Gravano, "Snowball" (2000). Identifiers and the lexical patterns
around them form a bipartite graph. A pattern is trusted for a PII kind if most identifiers it
matches are known to be of that kind. Unknown identifiers that match a trusted pattern are accepted
and become evidence for further patterns. For example, valid phone numbers after "call me on" let a
local number in the same context be accepted, and that number is then detected wherever it occurs.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cuadre.llm.corpus import select_utf8_texts
from cuadre.llm.pii_mentions import KINDS, PREFILTER_PATTERN, find_mentions
from cuadre.sources.scratch import materialize, materialize_with_metric

_MENTIONS_SCHEMA = "array<struct<kind: string, start: int, end: int, value: string, patterns: array<string>>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for accepting patterns and identifiers during bootstrapping.

    A pattern's confidence for a kind is the summed confidence of its identifiers of that kind,
    divided by one plus its total identifier count. Unknown identifiers are down-weighted to
    ``unknown_weight`` in that count, since they are the ones being discovered. A pattern is trusted
    once it reaches ``min_confidence`` and ``min_support`` distinct identifiers. An identifier
    inherits the confidence of its best pattern.
    """

    iterations: int = 3
    min_support: int = 8
    min_confidence: float = 0.75
    unknown_weight: float = 0.2


@dataclass(frozen=True)
class PiiFindings:
    """PII detection results.

    ``documents`` has ``doc_id`` and ``spans`` per input row; ``patterns`` has the trusted patterns.
    A span has ``kind``, ``start`` and exclusive ``end`` in code points, and a ``learned`` flag that
    is false for rule matches. Spans are sorted by kind (in ``KINDS`` order), then by start.
    """

    documents: DataFrame
    patterns: DataFrame


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> PiiFindings:
    """Detect email addresses, IPv4 addresses, card numbers, phone numbers and similar identifiers.

    The rules take the leftmost matches of each kind and drop those that fail validation: IP octets
    must be at most 255, cards need 16 to 19 digits that pass the Luhn check, and phones need 8 to
    15 digits after a plus. Rule spans are always kept, and learned spans never overlap them.

    ``seeds`` can supply known identifiers as ``kind`` and ``value``, including custom kinds. An
    empty text has no spans. Duplicate rows get the same spans, and each identifier counts once per
    pattern however often it occurs. Ties between kinds resolve to the alphabetically last one.
    """
    if bootstrap.iterations < 1:
        raise ValueError("bootstrapping needs at least one iteration")
    documents = materialize(_with_mentions(select_utf8_texts(docs)))
    mentions = documents.select("doc_id", "variant", F.inline("mentions"))
    edges = materialize(
        mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
    )
    initial_labels = mentions.select("value", "kind")
    if seeds is not None:
        initial_labels = initial_labels.union(seeds.select("value", "kind"))
    known_values = materialize(
        _select_most_confident_kinds(
            initial_labels.dropna().withColumn("confidence", F.lit(1.0))
        )
    )

    # Materialize every join input so that Spark can split skewed keys.
    for _ in range(bootstrap.iterations):
        patterns = materialize(_trusted_patterns(edges, known_values, bootstrap))
        candidates = _select_most_confident_kinds(edges.join(patterns, "pattern")).join(
            known_values, "value", "left_anti"
        )
        accepted, n_accepted = materialize_with_metric(candidates, F.count("*"))
        if not n_accepted:
            break
        known_values = known_values.union(accepted)

    learned_spans = (
        mentions.where(F.isnull("kind"))
        .drop("kind")
        .join(known_values, "value")
        .groupBy("doc_id", "variant")
        .agg(
            F.collect_set(
                _build_span(F.struct("kind", "start", "end"), learned=True)
            ).alias("learned")
        )
    )
    rule_spans = F.transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda mention: _build_span(mention, learned=False),
    )
    sorted_spans = F.sort_array(F.concat(rule_spans, F.coalesce("learned", F.array())))
    spans = F.transform(sorted_spans, lambda span: span.dropFields("rank")).alias(
        "spans"
    )
    joined = documents.join(learned_spans, ["doc_id", "variant"], "left")
    return PiiFindings(joined.select("doc_id", spans), patterns)


def _with_mentions(texts: DataFrame) -> DataFrame:
    arrow_type = to_arrow_type(DataType.fromDDL(_MENTIONS_SCHEMA))

    def extract_mentions(batch: pa.Array) -> pa.Array:
        mentions = [[] for _ in range(len(batch))]
        for row_idx in pc.indices_nonzero(
            pc.match_substring_regex(batch, PREFILTER_PATTERN)
        ).to_pylist():
            mentions[row_idx] = find_mentions(batch[row_idx].as_py())
        return pa.array(mentions, arrow_type)

    return texts.select(
        "doc_id",
        F.xxhash64("text").alias("variant"),
        F.arrow_udf(extract_mentions, _MENTIONS_SCHEMA)("text").alias("mentions"),
    )


def _select_most_confident_kinds(candidates: DataFrame) -> DataFrame:
    best = F.max(F.struct("confidence", "kind")).alias("best")
    return (
        candidates.groupBy("value")
        .agg(best)
        .select("value", "best.kind", "best.confidence")
    )


def _trusted_patterns(
    edges: DataFrame, known_values: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    # Sum as decimals so the total doesn't depend on row order.
    evidence = F.sum(F.col("confidence").cast("decimal(7,6)")).cast("double")
    by_kind = (
        edges.join(known_values, "value", "left")
        .groupBy("pattern", "kind")
        .agg(F.count("*").alias("support"), evidence.alias("evidence"))
    )
    by_pattern = by_kind.groupBy("pattern").agg(
        F.max(F.struct("evidence", "kind", "support")).alias("best"),
        F.sum(F.when(F.isnotnull("kind"), F.col("support"))).alias("known"),
        F.zeroifnull(F.sum(F.when(F.isnull("kind"), F.col("support")))).alias(
            "unknown"
        ),
    )
    weighted_count = F.col("known") + bootstrap.unknown_weight * F.col("unknown") + 1
    confidence = (F.col("best.evidence") / weighted_count).alias("confidence")
    return by_pattern.select("pattern", "best.kind", "best.support", confidence).where(
        (F.col("support") >= bootstrap.min_support)
        & (F.col("confidence") >= bootstrap.min_confidence)
    )


def _build_span(mention: Column, learned: bool) -> Column:
    kind_rank = F.array_position(F.lit(list(KINDS)), mention["kind"])
    return F.struct(
        F.when(kind_rank > 0, kind_rank).otherwise(len(KINDS) + 1).alias("rank"),
        *(mention[name].alias(name) for name in ("kind", "start", "end")),
        F.lit(learned).alias("learned"),
    )
