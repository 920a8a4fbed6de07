"""The main full-refresh job: clean the input, overwrite the sales table, export the monthly report.

The input is read once and shuffled once. Metrics are collected during the table write, and the
report is computed from the written table, so the two are always consistent.
"""

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import UTC, date, datetime
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cuadre.operators.cleaning import (
    clean_with_metrics,
    cleaning_metrics,
    require_no_nulls,
)
from cuadre.operators.ingest import cast_records
from cuadre.plans.exports import sync_latest_report, write_report
from cuadre.plans.tables import (
    SALES,
    CleaningCounts,
    get_latest_snapshot_date,
    set_snapshot_date,
)
from cuadre.quality.snapshots import validate_volume_loss
from cuadre.reports.summaries import monthly_report
from cuadre.schema import MISSING_TOKENS
from cuadre.session import limit_task_size
from cuadre.sources.csv_input import reading_sales_csv
from cuadre.sources.drop_folder import (
    REFUSED_FILES,
    ParsedFiles,
    parse_files,
    open_folder,
)
from cuadre.sources.literals import literal_frame
from cuadre.sources.scratch import releasing_scratch
from cuadre.sources.store import Retention, Table, publishing, publishing_together

logger = logging.getLogger(__name__)

NullPolicy = Literal["drop", "fail"]

AUDIT = Table(
    "run_audit",
    "snapshot_date date, loaded bigint, duplicates bigint, null_rows bigint, clean bigint, "
    "summary_rows bigint, started_at timestamp, seconds double",
)


@dataclass(frozen=True)
class RunMetrics(CleaningCounts):
    """Row counts and timing for one refresh."""

    summary_rows: int
    started_at: datetime
    seconds: float


def refresh(
    raw: DataFrame,
    table_location: str,
    report_location: str,
    *,
    on_null: NullPolicy = "drop",
    morning: date | None = None,
    max_loss_percent: int | None = None,
    refused_files: DataFrame | None = None,
    started_at: datetime | None = None,
    retentions: Sequence[Retention] = (),
) -> RunMetrics:
    """Overwrite the table and report from typed sales. A failed run leaves both unchanged.

    ``on_null="drop"`` drops rows with nulls, while ``"fail"`` rejects the whole load before
    anything is written. Schedulers pass the input's snapshot date as ``morning``: if a later
    snapshot is already published, only metrics are computed, so a delayed retry can't restore
    stale data. With ``max_loss_percent``, an input missing more than that share of a region's live
    sales is rejected as truncated. ``refused_files`` are published alongside the table. Pass
    ``started_at`` to include preprocessing in the run's duration. ``retentions`` track the files
    the run writes so they can be purged once superseded.
    """
    if on_null not in ("drop", "fail"):
        raise ValueError(f"on_null must be 'drop' or 'fail', not {on_null!r}")
    started_at = started_at or datetime.now(UTC)
    if on_null == "fail":
        require_no_nulls(raw)

    spark = raw.sparkSession
    locations = (table_location, report_location)
    with limit_task_size(spark), publishing_together(spark, *locations) as (
        tables,
        reports,
    ):
        for retention in retentions:
            retention.watch(tables)
            retention.watch(reports)
        latest_date = get_latest_snapshot_date(tables, SALES)
        if morning and latest_date and morning < latest_date:
            logger.warning(
                "the input of %s isn't published, because %s is live",
                morning,
                latest_date,
            )
            counts = cleaning_metrics(raw).first().asDict()
        else:
            sales, sales_metrics = clean_with_metrics(raw)
            tables.create(SALES)
            live_sales = tables.read(SALES)
            new_sales = tables.replace(SALES, sales)
            if max_loss_percent is not None:
                validate_volume_loss(live_sales, new_sales, max_loss_percent)
            report = monthly_report(new_sales)
            report_metrics = Observation()
            write_report(
                reports,
                report.observe(report_metrics, F.count("*").alias("summary_rows")),
            )
            if refused_files is not None:
                tables.replace(REFUSED_FILES, refused_files)
            if morning:
                set_snapshot_date(tables, SALES, morning)
            counts = sales_metrics.get | report_metrics.get
    if reports.has_changes:
        sync_latest_report(reports)

    seconds = (datetime.now(UTC) - started_at).total_seconds()
    run = RunMetrics(**counts, started_at=started_at, seconds=seconds)
    logger.info(
        "refreshed in %.2f s: %s, %d report rows", run.seconds, run, run.summary_rows
    )
    return run


def refresh_from_csv(
    spark: SparkSession,
    input_location: str,
    table_location: str,
    report_location: str,
    *,
    on_null: NullPolicy = "drop",
    morning: date | None = None,
    max_loss_percent: int | None = None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> RunMetrics:
    """Run :func:`refresh` on a CSV file, folder or glob pattern. An invalid file fails the run."""
    started_at = datetime.now(UTC)
    with reading_sales_csv(spark, input_location) as records:
        return refresh(
            cast_records(records, missing_tokens),
            table_location,
            report_location,
            on_null=on_null,
            morning=morning,
            max_loss_percent=max_loss_percent,
            started_at=started_at,
        )


def refresh_from_files(
    files: DataFrame, table_location: str, report_location: str
) -> RunMetrics:
    """Run :func:`refresh` on delivered files, skipping invalid ones and recording the reason."""
    return _refresh_from_parsed_files(
        datetime.now(UTC), parse_files(files), table_location, report_location
    )


@releasing_scratch()
def refresh_from_folder(
    spark: SparkSession, folder: str, table_location: str, report_location: str
) -> RunMetrics:
    """Like :func:`refresh_from_files`, for all files in a drop folder."""
    started_at = datetime.now(UTC)
    return _refresh_from_parsed_files(
        started_at, open_folder(spark, folder), table_location, report_location
    )


def record_run(
    spark: SparkSession, audit_location: str, morning: date, run: RunMetrics
) -> None:
    """Upsert a run's metrics into the audit table, keyed by snapshot date."""
    audit_row = literal_frame(spark, [(morning, *astuple(run))], AUDIT.schema)
    with publishing(spark, audit_location) as draft:
        draft.create(AUDIT)
        other_runs = draft.read(AUDIT).where(F.col("snapshot_date") != morning)
        # At one row per calendar day, the table always fits in a single file.
        draft.replace(AUDIT, other_runs.unionByName(audit_row).coalesce(1))


def _refresh_from_parsed_files(
    started_at: datetime, parsed: ParsedFiles, *locations: str
) -> RunMetrics:
    raw = cast_records(parsed.records)
    return refresh(raw, *locations, refused_files=parsed.refused, started_at=started_at)
