"""Export reports to files and read them back.

Exports are written by all tasks in parallel; reading a CSV export's files in name order preserves
the report's sort order. Downstream consumers expect the year column to be named ``año``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.reports.summaries import (
    REGION_MONTH,
    largest_sales,
    monthly_report,
    product_report,
    region_averages,
)
from cuadre.schema import AMOUNT_TYPE, MONEY_TYPE
from cuadre.sources.scratch import materialize, releasing_scratch
from cuadre.sources.store import Draft, Store, Table, publishing

REPORT_SCHEMA = f"region string, anio int, mes int, total_ventas {MONEY_TYPE}"
PRODUCT_SCHEMA = f"producto string, transacciones bigint, unidades_vendidas bigint, total_ventas {AMOUNT_TYPE}"

_LATEST_PREFIX = "latest_"
_SCHEMAS = {
    "monthly": REPORT_SCHEMA.replace("anio", "`año`"),
    "product": PRODUCT_SCHEMA,
    "region": "region string, promedio_venta double",
    "top": f"fecha string, region string, producto string, venta_total {AMOUNT_TYPE}",
}


def export_table(report_name: str = "monthly", file_format: str = "csv") -> Table:
    """Return the export table for the ``monthly``, ``product``, ``region`` or ``top`` report."""
    return Table(
        f"{report_name}_report_{file_format}", _SCHEMAS[report_name], file_format
    )


def write_report(draft: Draft, report: DataFrame, file_format: str = "csv") -> None:
    """Overwrite the monthly report in a draft."""
    draft.replace(
        export_table("monthly", file_format), report.withColumnRenamed("anio", "año")
    )


def latest_report_path(location: str, file_format: str = "csv") -> str:
    """Return the stable directory containing only the latest monthly report, for external tools."""
    return f"{location}/{_LATEST_PREFIX}{file_format}"


def sync_latest_report(published_draft: Draft, file_format: str = "csv") -> None:
    """Sync :func:`latest_report_path` with a newly published draft."""
    published_draft.mirror(
        export_table("monthly", file_format), f"{_LATEST_PREFIX}{file_format}"
    )


def read_report(
    spark: SparkSession, location: str, file_format: str = "csv"
) -> DataFrame:
    """Read the latest monthly report exported to a location. Fails if there is none."""
    report = Store(spark, location).read(export_table("monthly", file_format))
    return report.withColumnRenamed("año", "anio")


@releasing_scratch()
def export_report(
    sales: DataFrame, location: str, formats: Sequence[str] = ("csv",)
) -> None:
    """Compute the monthly report once from clean sales and overwrite its export in each format."""
    report = monthly_report(sales)
    if len(formats) > 1:
        report = materialize(report).orderBy(*REGION_MONTH)
    with publishing(sales.sparkSession, location) as draft:
        for file_format in formats:
            write_report(draft, report, file_format)
    for file_format in formats:
        sync_latest_report(draft, file_format)


def publish_reports(sales: DataFrame, location: str, file_format: str = "csv") -> None:
    """Overwrite all four reports atomically.

    Pass the stored sales table: it is read once per report, and provides a consistent snapshot
    even if a refresh publishes concurrently.
    """
    report_builders = {
        "product": product_report,
        "region": region_averages,
        "top": largest_sales,
    }
    with publishing(sales.sparkSession, location) as draft:
        write_report(draft, monthly_report(sales), file_format)
        for name, build_report in report_builders.items():
            draft.replace(export_table(name, file_format), build_report(sales))
    sync_latest_report(draft, file_format)


def control_totals(
    spark: SparkSession, location: str, file_format: str = "csv"
) -> DataFrame:
    """Return each published report's row count and the sum of its main metric (the last column)."""
    store = Store(spark, location)
    reports = {name: store.read(export_table(name, file_format)) for name in _SCHEMAS}
    totals = [
        report.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("report_rows"),
            F.zeroifnull(F.sum(report.columns[-1]))
            .cast("double")
            .alias("control_total"),
        )
        for name, report in reports.items()
    ]
    return reduce(DataFrame.unionByName, totals)
