"""Run repeated refreshes in one process without accumulating old table versions."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cuadre.plans.refresh import RunMetrics, refresh
from cuadre.sources.store import Retention

logger = logging.getLogger(__name__)


class Refresher:
    """Refreshes one table and report, and purges the versions its own refreshes have superseded.

    Retains ``keep`` superseded versions for active readers. Only files written by this instance
    are removed, never live data, unrelated files or files written by another process.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_location: str,
        report_location: str,
        keep: int = 1,
    ):
        self._locations = (table_location, report_location)
        self._retentions = [
            Retention(spark, location, keep) for location in set(self._locations)
        ]

    def refresh(self, raw: DataFrame, **options) -> RunMetrics:
        """Run :func:`cuadre.plans.refresh.refresh`, forwarding any options."""
        return refresh(raw, *self._locations, retentions=self._retentions, **options)

    def purge(self) -> list[str]:
        """Remove superseded sales, reports and version files, and orphans from failed refreshes.

        Returns the removed paths. If interrupted, the next call removes the rest.
        """
        removed_paths = sorted(
            path for retention in self._retentions for path in retention.purge()
        )
        for path in removed_paths:
            logger.info("removed %s", path)
        return removed_paths
