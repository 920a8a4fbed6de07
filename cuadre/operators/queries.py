"""Predefined queries that run each ingestion and cleaning step in isolation."""

from pyspark.sql import DataFrame, SparkSession

from cuadre.operators import cleaning
from cuadre.operators.ingest import select_columns, cast_records
from cuadre.sources.inputs import CSV_RECORDS, FEED, RAW_SALES


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five sales columns by name from the uploaded rows."""
    return select_columns(FEED.read(spark, data_dir))


def typed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the CSV records to the table's types, converting missing and invalid values to null."""
    return cast_records(CSV_RECORDS.read(spark, data_dir))


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the raw sales pass the not-null check, with null counts per column."""
    return cleaning.null_counts(RAW_SALES.read(spark, data_dir))


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows that contain nulls, keeping duplicates."""
    return cleaning.drop_nulls(RAW_SALES.read(spark, data_dir))


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the CSV records, keeping the first occurrence and counting those removed."""
    return cleaning.keep_first(typed_ingest(spark, data_dir))


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded, duplicate, null, clean and report row counts for the CSV records."""
    return cleaning.cleaning_metrics(typed_ingest(spark, data_dir))
