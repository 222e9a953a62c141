"""Streaming weekly class and attendance totals per branch.

A newer session version must retract the previous version's contribution, even if it falls in another week or
arrives arbitrarily late. The job therefore maintains three tables:

- ``ledger``: each session's latest version, pruned to the required columns and hash-partitioned by session ID
- ``counts``: session counts per branch, week and head count, partitioned by week. Deltas are integers, so
  correcting a bad head count leaves no floating-point error
- ``totals``: aggregates of the counts, partitioned by week

Each batch stages its versions as ledger upserts and rewrites only the affected week partitions. The batch takes
effect when the counts are committed, with the staged ledger snapshot in the commit metadata. The other two tables
are then synced to that commit, after a restart if necessary.
"""

from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnout.operators.volume import BRANCH_WEEK_KEYS, add_counted_week
from turnout.scale.workspace import checkpoint
from turnout.schemas import DOUBLE, LONG, STRING, UPDATE_VERSION, build_schema
from turnout.sources.schedule import to_versioned_sessions
from turnout.sources.snapshots import Snapshot, SnapshotTable
from turnout.sources.upserts import COMPACTION_RATIO, UpsertTable
from turnout.streaming.runner import start

ENTRY_SCHEMA = build_schema(
    UPDATE_VERSION,
    session_id=STRING,
    branch_id=LONG,
    week_key=STRING,
    head_count=DOUBLE,
)
COUNTS_SCHEMA = build_schema(
    branch_id=LONG, week_key=STRING, head_count=DOUBLE, sessions=LONG
)
TOTALS_SCHEMA = build_schema(
    branch_id=LONG, week_key=STRING, num_classes=LONG, total_attendance=DOUBLE
)
COUNT_KEYS = (*BRANCH_WEEK_KEYS, "head_count")


@dataclass(frozen=True)
class WeeklyTotals:
    """Manage the ledger, counts and totals tables under ``path``."""

    spark: SparkSession
    path: str

    @property
    def ledger(self) -> UpsertTable:
        storage = SnapshotTable(self.spark, f"{self.path}/ledger", ENTRY_SCHEMA)
        return UpsertTable(storage, ("session_id",), tuple(UPDATE_VERSION.names))

    @property
    def counts(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.path}/counts", COUNTS_SCHEMA)

    @property
    def totals(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.path}/totals", TOTALS_SCHEMA)

    def read(self) -> DataFrame:
        """Return totals for each branch and week with at least one counted session."""
        return self.totals.read()

    def open(self, initial_sessions_df: DataFrame) -> None:
        """Bootstrap the counts from the initial schedule if they don't exist, then sync the ledger and totals."""
        if not self.counts.exists():
            staged_ledger = self.ledger.staged(
                Snapshot(),
                _to_entries(initial_sessions_df).filter("week_key IS NOT NULL"),
            )
            entries_df = self.ledger.storage.read(
                staged_ledger.parts.values()
            ).selectExpr(*COUNT_KEYS, "1L AS sessions")
            self.counts.replace(
                _sum_net_counts(entries_df).hint("rebalance", "week_key"),
                asdict(staged_ledger),
                split_by="week_key",
            )
        self._follow_counts()

    def apply(self, updates_df: DataFrame) -> None:
        """Upsert a batch of session versions, retracting superseded counts and adding the new ones."""
        base_snapshot = self.ledger.storage.snapshot()
        incoming_df = checkpoint(self.ledger.newest(_to_entries(updates_df)))
        staged_ledger = self.ledger.staged(base_snapshot, incoming_df, COMPACTION_RATIO)
        existing_df = self.ledger.replaced_by(base_snapshot, staged_ledger, incoming_df)
        latest_df = self.ledger.newest(existing_df.unionByName(incoming_df)).selectExpr(
            *COUNT_KEYS, "1L AS sessions"
        )
        deltas_df = checkpoint(
            _sum_net_counts(latest_df.union(existing_df.selectExpr(*COUNT_KEYS, "-1L")))
        )

        affected_weeks = deltas_df.selectExpr("collect_set(week_key)").first()[0]
        counts_snapshot = self.counts.snapshot()
        previous_counts_df = self.counts.read(
            folder
            for week, folder in counts_snapshot.parts.items()
            if week in affected_weeks
        )
        _overwrite_week_partitions(
            self.counts,
            counts_snapshot,
            affected_weeks,
            _sum_net_counts(previous_counts_df.unionByName(deltas_df)),
            asdict(staged_ledger),
        )
        self._follow_counts()

    def _follow_counts(self) -> None:
        """Commit any pending ledger snapshot from the counts metadata, and recompute totals for stale weeks."""
        counts_snapshot = self.counts.snapshot()
        totals_snapshot = self.totals.snapshot()
        staged_ledger = Snapshot(**counts_snapshot.notes)
        if self.ledger.storage.snapshot().version == staged_ledger.version:
            self.ledger.storage.commit(
                staged_ledger, staged_ledger.parts, staged_ledger.notes
            )
        if stale_weeks := {
            week
            for week, _ in counts_snapshot.parts.items() ^ totals_snapshot.notes.items()
        }:
            changed_counts_df = self.counts.read(
                folder
                for week, folder in counts_snapshot.parts.items()
                if week in stale_weeks
            )
            totals_df = changed_counts_df.groupBy(*BRANCH_WEEK_KEYS).agg(
                F.expr("sum(sessions) AS num_classes"),
                F.expr("sum(sessions * head_count) AS total_attendance"),
            )
            _overwrite_week_partitions(
                self.totals,
                totals_snapshot,
                stale_weeks,
                totals_df,
                counts_snapshot.parts,
            )


def _to_entries(versions_df: DataFrame) -> DataFrame:
    return add_counted_week(to_versioned_sessions(versions_df)).selectExpr(
        *ENTRY_SCHEMA.names
    )


def _sum_net_counts(counts_df: DataFrame) -> DataFrame:
    net_counts_df = (
        counts_df.filter("week_key IS NOT NULL")
        .groupBy(*COUNT_KEYS)
        .agg(F.expr("sum(sessions) AS sessions"))
    )
    return net_counts_df.filter("sessions != 0")


def _overwrite_week_partitions(
    table: SnapshotTable,
    base_snapshot: Snapshot,
    weeks: Collection[str],
    df: DataFrame,
    metadata: dict,
) -> None:
    unchanged_partitions = {
        week: folder
        for week, folder in base_snapshot.parts.items()
        if week not in weeks
    }
    table.commit(
        base_snapshot,
        unchanged_partitions
        | table.stage(df.hint("rebalance", "week_key"), split_by="week_key"),
        metadata,
    )


def track_weekly_volume(
    initial_sessions_df: DataFrame,
    updates_df: DataFrame,
    path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that updates the weekly totals under ``path`` after each micro-batch."""
    WeeklyTotals(initial_sessions_df.sparkSession, path).open(initial_sessions_df)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        WeeklyTotals(batch_df.sparkSession, path).apply(batch_df)

    return start(
        updates_df.writeStream.foreachBatch(process_batch),
        checkpoint_path,
        trigger_interval,
    )
