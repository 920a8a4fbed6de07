"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes the session, the previous stage's output, and the data directory containing
``documents``, ``labels`` and ``benchmark``. All stages but the last only filter rows and preserve
the input schema. Every stage treats null text as empty, drops rows with a null ``doc_id``,
processes long texts without truncation, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    use_small_batches,
    exclude_documents,
)
from cuadre.llm.decontamination import find_benchmark_items
from cuadre.llm.exact_dedup import drop_duplicate_documents
from cuadre.llm.jaccard import JaccardJoin
from cuadre.llm.packing import pack
from cuadre.llm.quality import QualityClassifier, is_held_out
from cuadre.llm.queries import PACKING_VOCABULARY
from cuadre.sources.scratch import releasing_scratch, scratch_location


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Duplicate rows get the same prediction. If there are no labels, all documents are kept.
    """
    use_small_batches(spark)
    train_labels = LABELS.read(spark, sf_dir).where(~is_held_out(F.col("doc_id")))
    return QualityClassifier.train(
        DOCUMENTS.read(spark, sf_dir), train_labels
    ).accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id, even if rows are identical."""
    use_small_batches(spark)
    return drop_duplicate_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per cluster and all texts with no words."""
    use_small_batches(spark)
    clusters = JaccardJoin(docs).components()
    return exclude_documents(
        docs, clusters.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents that contain a benchmark item."""
    use_small_batches(spark)
    matches = find_benchmark_items(docs, BENCHMARK.read(spark, sf_dir))
    return exclude_documents(docs, matches.select("doc_id").distinct())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each row's segments with their ids."""
    use_small_batches(spark)
    return pack(docs, PACKING_VOCABULARY)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output as Parquet."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        output_path = scratch_location(spark, name)
        with releasing_scratch():
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
