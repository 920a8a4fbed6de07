"""Document quality classifier using boosted trees, with text statistics as the only features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.arrays import to_binary_array, flat, row_slices
from cuadre.llm.boosting import BoostingParams, Forest
from cuadre.llm.corpus import select_texts
from cuadre.llm.text_statistics import STATISTICS, compute_text_statistics

# Documents scoring below this threshold are rejected. Set below 0.5 to keep borderline documents.
MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    forest: Forest

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        boosting: BoostingParams = BoostingParams(),
    ) -> "QualityClassifier":
        """Train on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

        Training runs in a single process, so it samples at most ``max_examples`` documents, taking
        those with the lowest id hashes. Null, invalid and conflicting labels are ignored, and
        duplicate rows count once. With no training examples, every text scores 0.5.
        """
        texts = select_texts(docs)
        sort_keys = F.xxhash64("doc_id"), "doc_id"
        valid_labels = (
            labels.where(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
            .where(F.col("label").isin(0, 1))
        )
        sampled_labels = (
            valid_labels.join(texts, "doc_id", "left_semi")
            .orderBy(*sort_keys)
            .limit(max_examples)
        )
        packed_features = F.arrow_udf(_packed_statistics, "binary")("text").alias(
            "statistics"
        )
        examples = texts.join(F.broadcast(sampled_labels), "doc_id").select(
            "doc_id", "label", packed_features
        )
        sample = (
            examples.distinct()
            .orderBy(*sort_keys, "statistics")
            .limit(max_examples)
            .toArrow()
        )
        features = flat(sample["statistics"], np.float32)[0].reshape(
            -1, len(STATISTICS)
        )
        return cls(boosting.fit(features, sample["label"].to_numpy()))

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good quality. Null text is treated as empty."""
        forest = self.forest

        def quality_score(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for row_slice in row_slices(texts):
                scores[row_slice] = forest.probabilities(
                    compute_text_statistics(texts[row_slice])
                )
            return pa.array(scores)

        return F.arrow_udf(quality_score, "double")(F.coalesce(text, F.lit("")))

    def accepted(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to rows scoring at least ``min_score``. Keeps all columns and needs no shuffle."""
        return docs.where(F.isnotnull("doc_id")).where(self.score("text") >= min_score)


def is_held_out(doc_id: Column, n_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold reserved for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n_folds == 0


def _packed_statistics(texts: pa.Array) -> pa.Array:
    statistics = np.empty((len(texts), len(STATISTICS)), np.float32)
    for row_slice in row_slices(texts):
        statistics[row_slice] = compute_text_statistics(texts[row_slice])
    return to_binary_array(
        statistics.ravel(), np.arange(len(texts) + 1) * len(STATISTICS)
    )
