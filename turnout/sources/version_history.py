"""SCD Type 2 history: every version of each session with its validity interval.

The schedule table overwrites a head count when it is corrected. This table retains the old value, so edits can be
audited and a past run can be reproduced against the exact schedule it read.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.scale.joins import salted_join, split_by_bloom_filter
from turnout.scale.ranking import add_row_numbers
from turnout.scale.workspace import checkpoint
from turnout.schemas import INT, TIMESTAMP_NTZ, LONG, SCHEDULE, STRING, build_schema
from turnout.sources.snapshots import SnapshotTable
from turnout.sources.upserts import COMPACTION_RATIO, UpsertTable

HISTORY_SCHEMA = build_schema(
    SCHEDULE,
    version=INT,
    update_id=LONG,
    valid_from=TIMESTAMP_NTZ,
    valid_to=TIMESTAMP_NTZ,
    changed_columns=STRING,
)
STORED_HISTORY_SCHEMA = build_schema(HISTORY_SCHEMA, load=LONG)

# Versions per bucket in the lag/lead window. Bucketing spreads a skewed session across tasks.
STRETCH = 10_000


@dataclass(frozen=True)
class VersionHistory:
    """The session version history stored at ``path``."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(
            SnapshotTable(self.spark, self.path, STORED_HISTORY_SCHEMA),
            ("session_id", "update_id"),
            ("load",),
        )

    def read(self) -> DataFrame:
        """Return one row per version, numbered from 1 and valid from ``valid_from`` to ``valid_to`` (exclusive).

        The initial version has a null ``valid_from`` and the latest a null ``valid_to``. ``changed_columns`` lists the
        columns that differ from the previous version.
        """
        self.table.storage.require()
        return self.table.read().select(*HISTORY_SCHEMA.names)

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the schedule as of ``timestamp`` (source store time), including ``saved_at`` and ``update_id``."""
        timestamp_sql = f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"
        active_versions = self.read().filter(
            f"(valid_from <= {timestamp_sql}) IS NOT FALSE AND (valid_to > {timestamp_sql}) IS NOT FALSE"
        )
        return active_versions.selectExpr(
            *SCHEDULE.names, "valid_from AS saved_at", "update_id"
        )

    def open(self, initial_sessions: DataFrame) -> None:
        """Initialize the history with each session's first version, unless the table already exists."""
        if not self.table.exists():
            self.table.replace(
                initial_sessions.selectExpr(*SCHEDULE.names, "1 AS version").to(
                    STORED_HISTORY_SCHEMA
                )
            )

    def load(self, updates: DataFrame) -> None:
        """Merge updates into the history in ``saved_at``, ``update_id`` order, handling late and duplicate records.

        Only the affected sessions are renumbered and written, in a single commit, so a load is safe to retry.
        """
        incoming_df = updates.selectExpr(
            *SCHEDULE.names, "update_id", "saved_at AS valid_from"
        ).to(STORED_HISTORY_SCHEMA)
        affected_ids = checkpoint(updates.select("session_id").distinct())
        candidate_df, _ = split_by_bloom_filter(
            self.table.storage.read(), affected_ids, ["session_id"]
        )
        existing_df = salted_join(
            candidate_df,
            affected_ids,
            ["session_id"],
            "left_semi",
            spread_by=["update_id"],
        )
        versions = self.table.newest(existing_df.unionByName(incoming_df))
        load_id = F.lit(self.table.storage.snapshot().version).cast("long")
        self.table.upsert(
            _sequence_versions(versions).withColumn("load", load_id), COMPACTION_RATIO
        )


def _sequence_versions(versions: DataFrame) -> DataFrame:
    """Number the versions and diff each against the previous one. Buckets overlap by one row per side for lag/lead."""
    unnumbered = versions.select(*SCHEDULE.names, "update_id", "valid_from")
    numbered = add_row_numbers(
        unnumbered, "version", ["valid_from", "update_id"], ["session_id"]
    )
    bucket_expr = f"explode(sequence((version - 1) DIV {STRETCH}, (version + 1) DIV {STRETCH})) AS stretch"
    window_sql = "OVER (PARTITION BY session_id, stretch ORDER BY version)"
    change_exprs = ", ".join(
        f"IF({name} <=> lag({name}) {window_sql}, NULL, {name!r})"
        for name in SCHEDULE.names
    )
    history_df = numbered.selectExpr("*", bucket_expr).selectExpr(
        "*",
        f"lead(valid_from) {window_sql} AS valid_to",
        f"IF(version > 1, concat_ws(',', {change_exprs}), NULL) AS changed_columns",
    )
    return history_df.filter(f"stretch = version DIV {STRETCH}").to(HISTORY_SCHEMA)
