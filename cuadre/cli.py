"""Command-line interface. Each invocation runs one job, for use with cron or another scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cuadre.catalog import discover_queries
from cuadre.errors import format_error
from cuadre.operators.ingest import cast_records
from cuadre.plans import (
    adhoc,
    compaction,
    deliveries,
    exports,
    loads,
    merges,
    refresh,
    tables,
)
from cuadre.reports.summaries import numbered_report
from cuadre.session import get_session
from cuadre.sources.csv_input import reading_sales_csv
from cuadre.sources.drop_folder import REFUSED_FILES
from cuadre.sources.formats import FORMATS, write_files
from cuadre.sources.inputs import FEED, PRODUCT_LIMITS
from cuadre.sources.store import Store
from cuadre.streaming import daily_close, ingest, monitors

logger = logging.getLogger("cuadre")

_MERGE_JOBS = {
    "summary": merges.upsert_summary,
    "months": merges.reload_changed_months,
    "history": merges.merge_history,
}
_STREAMING_JOBS = {
    "sales": ingest.ingest_sales,
    "monthly": ingest.track_monthly_revenue,
    "top": ingest.track_top_sales,
    "close": daily_close.track_daily_close,
    "quality": monitors.track_quality,
    "alerts": monitors.raise_range_alerts,
    "silences": monitors.track_silences,
}

_OPTIONS = {
    "--input": {"required": True, "help": "CSV file, folder or glob pattern"},
    "--data": {"required": True, "help": "folder with the Parquet inputs"},
    "--table": {"required": True, "help": "location of the stored tables"},
    "--report": {"required": True, "help": "location of the exported reports"},
    "--audit": {"help": "location of an audit table to record the run in"},
    "--catalog-table": {"help": "name of a catalog table to point at the new rows"},
    "--morning": {
        "type": date.fromisoformat,
        "help": "day of the input (default: today)",
    },
    "--through": {
        "type": date.fromisoformat,
        "required": True,
        "help": "last day to load",
    },
    "--on-null": {
        "choices": ("drop", "fail"),
        "default": "drop",
        "help": "for incomplete rows",
    },
    "--max-loss": {
        "type": int,
        "help": "refuse to lose over this percentage of a region's sales",
    },
    "--ledger": {
        "help": "location of the delivery ledger (default: that of the tables)"
    },
    "--file-mb": {"type": int, "default": 128, "help": "size that files should have"},
    "--interval": {
        "help": "keep running at this pace, such as '1 minute' (default: catch up)"
    },
    "--sales-as": {
        "default": tables.SALES.name,
        "help": "name of the sales table in the SQL",
    },
    "--format": {"choices": FORMATS, "default": "csv"},
    "--output": {
        "help": "new folder to write all rows to, instead of showing the first"
    },
    "--rows": {"type": int, "default": 100, "help": "number of rows to show"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. If it fails, log the error once and return exit status 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(get_session(), args)
    except Exception as error:
        logger.error("%s", format_error(error), exc_info=args.traceback)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cuadre", description="Sales data jobs on Apache Spark."
    )
    parser.add_argument(
        "--traceback", action="store_true", help="show where a failure arose"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    csv_opts = ("--input", "--morning")
    output_opts = ("--output", "--format", "--rows")
    refresh_opts = ("--on-null", "--max-loss", "--audit", "--catalog-table")
    add_command("refresh", _refresh, *csv_opts, "--table", "--report", *refresh_opts)
    add_command(
        "refresh-folder", _refresh_folder, "--input", "--table", "--report", "--rows"
    )
    add_command("merge", _merge, *csv_opts, "--table").add_argument(
        "target", choices=_MERGE_JOBS
    )
    add_command("load", _load, "--data", "--table", "--through")
    add_command("load-folder", _load_folder, "--input", "--table", "--ledger")
    add_command("compact", _compact, "--table", "--file-mb", "--rows")
    stream_parser = add_command("stream", _stream, "--data", "--table", "--interval")
    stream_parser.add_argument("job", choices=_STREAMING_JOBS)
    add_command("watch", _watch, "--input", "--table", "--interval")
    add_command("pack", _publish_reports, "--table", "--report", "--format")
    add_command("show-report", _show_report, "--report", "--format", "--rows")
    add_command("sql", _run_sql, "--table", "--sales-as", *output_opts).add_argument(
        "statement"
    )
    add_command("query", _run_query, "--data", *output_opts).add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add_command("superseded", _list_superseded, "--table")
    return parser


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the sales CSV, clean it, replace the sales table and export the monthly report."""
    batch_date = args.morning or date.today()
    run = refresh.refresh_from_csv(
        spark,
        args.input,
        args.table,
        args.report,
        on_null=args.on_null,
        morning=batch_date,
        max_loss_percent=args.max_loss,
    )
    if args.audit:
        refresh.record_run(spark, args.audit, batch_date, run)
    if args.catalog_table:
        adhoc.register_in_catalog(spark, args.table, args.catalog_table)
    print(exports.latest_report_path(args.report))


def _refresh_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh from a folder of CSV files with mixed layouts, and list those that were refused."""
    refresh.refresh_from_folder(spark, args.input, args.table, args.report)
    Store(spark, args.table).read(REFUSED_FILES).show(args.rows, truncate=False)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a morning's CSV into a stored summary, a table stored by month, or a sales history."""
    with reading_sales_csv(spark, args.input) as records:
        _MERGE_JOBS[args.target](
            cast_records(records), args.morning or date.today(), args.table
        )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the feed's sales that the table doesn't hold yet."""
    loads.load_new_sales(FEED.read(spark, args.data), args.table, args.through)


def _load_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the new sales of a folder's new CSV files, and enter every file in a ledger."""
    deliveries.load_folder(spark, args.input, args.table, args.ledger or args.table)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files that loads have left in the sales table."""
    compaction.compact_sales(spark, args.table, args.file_mb * 2**20).show(args.rows)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the feed, resuming where it last stopped."""
    limits = [PRODUCT_LIMITS.read(spark, args.data)] if args.job == "alerts" else []
    feed = FEED.stream(spark, args.data)
    _STREAMING_JOBS[args.job](
        feed, *limits, args.table, args.interval
    ).awaitTermination()


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files as they arrive in a folder, and keep the product summary current."""
    ingest.watch_folder(spark, args.input, args.table, args.interval).awaitTermination()


def _publish_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the monthly, product, region and top-sales reports, and show their control totals."""
    exports.publish_reports(
        tables.read_sales(spark, args.table), args.report, args.format
    )
    exports.control_totals(spark, args.report, args.format).show(truncate=False)


def _show_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the exported monthly report and show it in order, with its row count."""
    report = exports.read_report(spark, args.report, args.format)
    numbered_report(report).show(args.rows, truncate=False)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a SQL statement over the stored tables."""
    table_aliases = {tables.SALES.name: args.sales_as}
    _write_or_show(
        adhoc.run_sql(spark, args.table, args.statement, table_aliases), args
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders and version files that are no longer live. Nothing is removed."""
    for path in Store(spark, args.table).superseded():
        print(path)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        write_files(df, args.output, args.format)
    else:
        df.show(args.rows, truncate=False)
