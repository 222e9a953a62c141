"""Snapshot-based tables with atomic commits.

Overwriting a folder deletes before it writes, so an interrupted job leaves readers with a partial table.
Instead, data is always written to a new folder, and a small versioned commit file lists the folders that
make up the table::

    <root>/data/<random>/...      immutable data files
    <root>/commits/000000007.json {"parts": {name: folder}, "notes": {...}}

Nothing is deleted. ``unused_paths`` lists the paths that a retention job can remove.
"""

import json
import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from turnout import files
from turnout.errors import ConcurrentWriteError, MissingTableError
from turnout.sources.tables import check_schema, empty_table

log = logging.getLogger(__name__)

APPENDS_KEY = "appends"
MERGED_PARTS = 16


@dataclass(frozen=True)
class Snapshot:
    """A table version: its named ``parts`` and commit metadata (``notes``). Version 0 means no table exists."""

    version: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table stored under ``root`` with a declared ``schema``."""

    spark: SparkSession
    root: str
    schema: StructType

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        commits = self._commit_names()
        if not commits:
            return Snapshot()
        manifest = json.loads(
            files.read_text(self.spark, f"{self.root}/commits/{commits[-1]}")
        )
        return Snapshot(
            int(commits[-1].removesuffix(".json")), manifest["parts"], manifest["notes"]
        )

    def exists(self) -> bool:
        return self.snapshot().version > 0

    def require(self) -> None:
        """Raise if the table does not exist. A mistyped path would otherwise read as an empty table."""
        if not self.exists():
            raise MissingTableError(f"nothing has been published under {self.root}")

    def read(self, folders: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given folders. Later commits do not affect the result."""
        folders = self.snapshot().parts.values() if folders is None else folders
        paths = [f"{self.root}/{folder}" for folder in folders]
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def stage(self, df: DataFrame, split_by: str | None = None) -> dict[str, str]:
        """Write ``df`` as new, uncommitted parts: a single part, or one per value of ``split_by``."""
        check_schema(df.schema, self.schema, self.root)
        folder = f"data/{uuid.uuid4().hex}"
        if split_by is None:
            df.selectExpr(*self.schema.names).write.parquet(f"{self.root}/{folder}")
            return {folder: folder}
        writer = df.selectExpr(
            *self.schema.names, f"{split_by} AS part"
        ).write.partitionBy("part")
        writer.parquet(f"{self.root}/{folder}")
        entries = files.list_names(self.spark, f"{self.root}/{folder}")
        return {
            name.removeprefix("part="): f"{folder}/{name}"
            for name in entries
            if name.startswith("part=")
        }

    def commit(self, base: Snapshot, parts: dict[str, str], notes: dict) -> None:
        """Commit ``parts`` as the next snapshot, or raise if another commit was made since ``base`` was read."""
        manifest = json.dumps({"parts": parts, "notes": notes}, indent=1)
        if not files.create_text_atomically(
            self.spark, f"{self.root}/commits", f"{base.version + 1:09d}.json", manifest
        ):
            raise ConcurrentWriteError(
                f"{self.root} was changed by another job; run this one again"
            )

    def replace(
        self, df: DataFrame, notes: dict | None = None, split_by: str | None = None
    ) -> None:
        """Atomically overwrite the table with ``df``."""
        self.commit(self.snapshot(), self.stage(df, split_by), notes or {})

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as a new part. Every ``MERGED_PARTS`` same-tier parts are compacted to limit the part count."""
        base = self.snapshot()
        append_count = base.notes.get(APPENDS_KEY, 0) + 1
        part_names = list(base.parts)
        tiers_to_compact = next(
            power for power in count() if append_count % MERGED_PARTS ** (power + 1)
        )
        retained_parts = {
            name: base.parts[name]
            for name in part_names[
                : len(part_names) - tiers_to_compact * (MERGED_PARTS - 1)
            ]
        }
        if tiers_to_compact:
            existing_df = self.read(
                folder
                for name, folder in base.parts.items()
                if name not in retained_parts
            )
            df = existing_df.unionByName(df.selectExpr(*self.schema.names))
        self.commit(
            base,
            retained_parts | self.stage(df),
            base.notes | {APPENDS_KEY: append_count},
        )

    def unused_paths(self) -> list[str]:
        """List old commits and folders orphaned by overwrites or failed writes. Call only while no job is writing."""
        referenced = {folder.split("/")[1] for folder in self.snapshot().parts.values()}
        orphaned_folders = [
            f"data/{name}"
            for name in files.list_names(self.spark, f"{self.root}/data")
            if name not in referenced
        ]
        old_commits = [f"commits/{name}" for name in self._commit_names()[:-1]]
        return [f"{self.root}/{path}" for path in old_commits + orphaned_folders]

    def _commit_names(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, f"{self.root}/commits")
            if name.endswith(".json")
        ]


def publish(df: DataFrame, path: str, notes: dict | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and the commit metadata ``notes``, then read it back."""
    table = SnapshotTable(df.sparkSession, path, df.schema)
    table.replace(df, notes)
    log.info("published %s", path)
    return table.read()
