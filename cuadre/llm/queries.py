"""Predefined queries over the corpus tables in a data directory, returning compact results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES, select_texts
from cuadre.llm.decontamination import mark_contaminated
from cuadre.llm.exact_dedup import run_dedup_once
from cuadre.llm.extraction import extract_main_text
from cuadre.llm.jaccard import JaccardJoin
from cuadre.llm.packing import pack
from cuadre.llm.pii import detect_pii
from cuadre.llm.pii_mentions import KINDS
from cuadre.llm.quality import MIN_SCORE, QualityClassifier, is_held_out
from cuadre.llm.repeats import remove_duplicate_substrings
from cuadre.llm.token_files import read_token_files, write_token_files
from cuadre.llm.tokens import Vocabulary
from cuadre.sources.scratch import scratch_location

TOKENIZER_FILE = "word_bpe_49k.json"
STORAGE_VOCABULARY = Vocabulary(TOKENIZER_FILE, end_id=1)
PACKING_VOCABULARY = Vocabulary(TOKENIZER_FILE, end_id=2)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and return a summary per document."""
    location = scratch_location(spark, "tokens")
    write_token_files(DOCUMENTS.read(spark, data_dir), location, STORAGE_VOCABULARY)
    documents = read_token_files(spark, location)
    return documents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, verbatim or with substituted values."""
    return mark_contaminated(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a 0.75 Jaccard threshold on five-word shingles."""
    return JaccardJoin(DOCUMENTS.read(spark, data_dir)).components()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule-based PII counts and digest, plus all its spans as a string."""
    documents = detect_pii(DOCUMENTS.read(spark, data_dir)).documents
    rule_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_rule_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return documents.select(
        "doc_id",
        *(count_rule_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(PAGES.read(spark, data_dir))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in 4,096-token training sequences."""
    return pack(DOCUMENTS.read(spark, data_dir), PACKING_VOCABULARY).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and summarize the result per document.

    Each row has the removed byte and span counts, and a digest of the remaining text.
    """
    return remove_duplicate_substrings(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and size of each document's exact-duplicate group."""
    return run_dedup_once(spark, DOCUMENTS.pattern(data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained without the 20% holdout fold."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = is_held_out(F.col("doc_id"))
    classifier = QualityClassifier.train(
        docs, LABELS.read(spark, data_dir).where(~held_out)
    )
    scored = select_texts(docs).select(
        "doc_id", held_out.alias("held_out"), classifier.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))
