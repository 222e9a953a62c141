"""The published report, partitioned by week so one week can be replaced without reading or rewriting the others."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout.errors import SchemaError
from turnout.schemas import REPORT, SINGLE_FIT_REPORT
from turnout.sources.export import export_report
from turnout.sources.snapshots import Snapshot, SnapshotTable

log = logging.getLogger(__name__)

RUN_DATES_KEY = "run_date_by_week"
COLUMNS_KEY = "columns"
UNDELIVERED_WEEKS_KEY = "undelivered_weeks"
ALL_WEEKS = "all"


class ReportStore:
    """Reads and overwrites the report at ``path``, and tracks which run last refreshed each week.

    If the export directory ``documents`` is set, each commit also records the weeks that ``deliver`` must export.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType = REPORT,
        documents: str | None = None,
    ) -> None:
        self.table = SnapshotTable(spark, path, schema)
        self.documents = documents

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "ReportStore":
        """Open the existing report at ``path`` using the schema it was published with."""
        store = cls(spark, path)
        store.table.require()
        is_single_fit = (
            store.table.snapshot().notes.get(COLUMNS_KEY) == SINGLE_FIT_REPORT.names
        )
        return cls(spark, path, SINGLE_FIT_REPORT) if is_single_fit else store

    def read(self) -> DataFrame:
        return self.table.read(self._matching_snapshot().parts.values())

    def run_date_by_week(self) -> dict[str, str]:
        """Return the dates of completed runs, keyed by the week they published."""
        return self.table.snapshot().notes.get(RUN_DATES_KEY, {})

    def write_report_full(self, report: DataFrame) -> None:
        """Overwrite the whole report, dropping the existing rows of every week."""
        metadata = {
            COLUMNS_KEY: self.table.schema.names,
            UNDELIVERED_WEEKS_KEY: [ALL_WEEKS] if self.documents else [],
        }
        self.table.replace(
            report.hint("rebalance", "week_key"), metadata, split_by="week_key"
        )
        log.info("replaced the whole report in %s", self.table.root)

    def write_report_weeks(
        self, report: DataFrame, week_keys: Sequence[str], run_date: str
    ) -> None:
        """Overwrite the given weeks across all branches and row types; a week with no new rows is cleared.

        The run date is committed atomically with the rows. There are only a few weeks, so each task writes its own
        file per week to avoid a shuffle.
        """
        base = self._matching_snapshot()
        retained_parts = {
            week: folder for week, folder in base.parts.items() if week not in week_keys
        }
        new_parts = self.table.stage(
            report.filter(F.col("week_key").isin(*week_keys)), split_by="week_key"
        )
        run_dates = base.notes.get(RUN_DATES_KEY, {}) | dict.fromkeys(
            week_keys, run_date
        )
        pending_weeks = sorted(
            {
                *base.notes.get(UNDELIVERED_WEEKS_KEY, []),
                *(week_keys if self.documents else []),
            }
        )
        self.table.commit(
            base,
            retained_parts | new_parts,
            {
                COLUMNS_KEY: self.table.schema.names,
                RUN_DATES_KEY: run_dates,
                UNDELIVERED_WEEKS_KEY: pending_weeks,
            },
        )
        log.info(
            "replaced the weeks %s in %s for run date %s",
            week_keys,
            self.table.root,
            run_date,
        )

    def deliver(self) -> DataFrame:
        """Export all pending weeks, including any left by an interrupted run, and return the report."""
        base = self._matching_snapshot()
        if self.documents and (pending_weeks := base.notes.get(UNDELIVERED_WEEKS_KEY)):
            weeks = None if ALL_WEEKS in pending_weeks else pending_weeks
            folders = [
                folder
                for week, folder in base.parts.items()
                if weeks is None or week in weeks
            ]
            export_report(self.table.read(folders), self.documents, weeks)
            self.table.commit(
                base, base.parts, base.notes | {UNDELIVERED_WEEKS_KEY: []}
            )
        return self.read()

    def _matching_snapshot(self) -> Snapshot:
        snapshot = self.table.snapshot()
        expected_columns = self.table.schema.names
        if snapshot.notes.get(COLUMNS_KEY, expected_columns) != expected_columns:
            raise SchemaError(
                f"{self.table.root} holds a report with other columns: {snapshot.notes[COLUMNS_KEY]}"
            )
        return snapshot
