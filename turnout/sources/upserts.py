"""Upsert tables that hold the latest version of each key."""

from collections.abc import Container
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.scale.joins import split_by_bloom_filter
from turnout.scale.ranking import get_latest_versions
from turnout.scale.workspace import checkpoint, estimate_num_partitions
from turnout.sources.snapshots import Snapshot, SnapshotTable

PART_COUNT_KEY = "part_count"
LAYER_ROWS_KEY = "layer_rows"

# Repartition a table once its estimated size requires this multiple of its current partition count.
GROWTH_FACTOR = 4
# Compact changes into the layer below once they reach this fraction of its row count.
COMPACTION_RATIO = 0.25


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table, hash-partitioned by key. Partition ``7`` may have delta layers ``7+`` and ``7++``.

    Each layer is several times smaller than the one below, so a partition has few layers and a row is rewritten only
    a few times per layer, regardless of table size. Conflicts are resolved by version rather than arrival order, so
    upserts are idempotent and batches can arrive out of order.
    """

    storage: SnapshotTable
    key: tuple[str, ...]
    version: tuple[str, ...]

    def exists(self) -> bool:
        return self.storage.exists()

    def read(self) -> DataFrame:
        """Return the latest row per key. Only the deltas and the few base rows they may replace are shuffled."""
        layers = self.storage.snapshot().parts
        base_df = self.storage.read(
            folder for name, folder in layers.items() if "+" not in name
        )
        if not (
            delta_folders := [folder for name, folder in layers.items() if "+" in name]
        ):
            return base_df
        return self._overlaid(base_df, self.storage.read(delta_folders))

    def newest(self, versions: DataFrame) -> DataFrame:
        """Return the latest version of each key."""
        return get_latest_versions(versions, self.key, self.version)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key and is evaluated twice."""
        self._commit(self.staged(Snapshot(self.storage.snapshot().version), df))

    def create(self, df: DataFrame, changes: DataFrame) -> None:
        """Create the table from ``df``, which has one row per key, and any number of further versions in ``changes``.

        The table is written once, in parallel, as a single table partition, so unchanged rows are not shuffled. It is
        repartitioned by the first upsert or compaction that finds it too large for one partition.
        """
        base = self.storage.snapshot()
        (folder,) = self.storage.stage(self._overlaid(df, changes)).values()
        metadata = {
            PART_COUNT_KEY: 1,
            LAYER_ROWS_KEY: {"0": self.storage.read([folder]).count()},
        }
        self.storage.commit(base, {"0": folder}, metadata)

    def upsert(self, updates: DataFrame, compaction_ratio: float = 0) -> None:
        """Upsert ``updates``, which may contain multiple versions per key.

        By default the affected partitions are rewritten, which suits a single large batch and keeps reads a plain
        scan. Streaming jobs pass ``COMPACTION_RATIO`` so that write volume scales with batch size.
        """
        self._commit(
            self.staged(
                self.storage.snapshot(),
                checkpoint(self.newest(updates)),
                compaction_ratio,
            )
        )

    def compact(self) -> None:
        """Compact all delta layers and repartition the table for its current size."""
        self.storage.require()
        self._commit(
            self.staged(Snapshot(self.storage.snapshot().version), self.read())
        )

    def staged(
        self, base: Snapshot, updates: DataFrame, compaction_ratio: float = 0
    ) -> Snapshot:
        """Stage ``updates`` (one row per key) on ``base``, compacting as needed. Return the uncommitted snapshot."""
        num_partitions, layer_sizes = base.notes.get(PART_COUNT_KEY, 0), base.notes.get(
            LAYER_ROWS_KEY, {}
        )
        retained_sizes, new_sizes = {
            name: layer_sizes.get(name, 0) for name in base.parts
        }, self._sizes(updates, num_partitions or 1)
        incoming_count = sum(new_sizes.values())
        total_count = sum(retained_sizes.values()) + incoming_count
        target_partitions = estimate_num_partitions(updates.sparkSession, total_count)
        if needs_repartition := target_partitions >= GROWTH_FACTOR * num_partitions:
            num_partitions, retained_sizes, new_sizes = (
                target_partitions,
                {},
                {
                    str(partition): total_count // target_partitions
                    for partition in range(target_partitions)
                },
            )
        else:
            retained_sizes, new_sizes = _plan_compaction(
                retained_sizes, new_sizes, compaction_ratio
            )
        layers_to_compact = base.parts.keys() - retained_sizes.keys()

        existing_df = self.storage.read(
            base.parts[name] for name in sorted(layers_to_compact)
        )
        unchanged_df = None
        # Rows unaffected by a small batch are already partitioned correctly, so copy them without a shuffle.
        if not needs_repartition and incoming_count < COMPACTION_RATIO * sum(
            layer_sizes.get(name, 0) for name in layers_to_compact
        ):
            existing_df, unchanged_df = split_by_bloom_filter(
                existing_df,
                self._newer_keys(base, layers_to_compact, updates),
                self.key,
            )
        versions = existing_df.unionByName(updates.selectExpr(*existing_df.columns))
        partitioned_df = versions.withColumn(
            "_part", self._part(num_partitions)
        ).repartitionById(num_partitions, "_part")
        merged_df = (
            get_latest_versions(partitioned_df, ["_part", *self.key], self.version)
            if layers_to_compact
            else partitioned_df
        )
        if unchanged_df is not None:
            merged_df = merged_df.unionByName(
                unchanged_df.withColumn("_part", self._part(num_partitions))
            )
        staged_parts = self.storage.stage(merged_df, split_by="_part")
        # Recount compacted layers: summed sizes overcount repeated keys and would increasingly delay stream compaction.
        if compaction_ratio and (
            rewritten_partitions := layers_to_compact & staged_parts.keys()
        ):
            new_sizes |= self._sizes(
                self.storage.read(
                    staged_parts[partition] for partition in rewritten_partitions
                ),
                num_partitions,
            )

        top_layers = {
            _next_layer_name(partition, retained_sizes): partition
            for partition in staged_parts
        }
        layers = {name: base.parts[name] for name in retained_sizes} | {
            name: staged_parts[partition] for name, partition in top_layers.items()
        }
        layer_sizes = retained_sizes | {
            name: new_sizes[partition] for name, partition in top_layers.items()
        }
        return replace(
            base,
            parts=layers,
            notes={PART_COUNT_KEY: num_partitions, LAYER_ROWS_KEY: layer_sizes},
        )

    def replaced_by(
        self, base: Snapshot, staged: Snapshot, updates: DataFrame
    ) -> DataFrame:
        """Return the latest version in ``base`` of each key in ``updates``, the batch that produced ``staged``."""
        affected_partitions = {
            name.rstrip("+") for name, _ in staged.parts.items() ^ base.parts.items()
        }
        existing_df = self.storage.read(
            folder
            for name, folder in base.parts.items()
            if name.rstrip("+") in affected_partitions
        )
        return self.newest(
            split_by_bloom_filter(existing_df, updates, self.key)[0].join(
                updates, list(self.key), "left_semi"
            )
        )

    def _overlaid(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        candidate_df, unchanged_df = split_by_bloom_filter(base_df, changes, self.key)
        return unchanged_df.unionByName(self.newest(candidate_df.unionByName(changes)))

    def _newer_keys(
        self, base: Snapshot, layers_to_compact: set[str], updates: DataFrame
    ) -> DataFrame:
        """Return the keys that may need deduplication: those in ``updates`` or in the delta layers being compacted."""
        changes = self.storage.read(
            base.parts[name] for name in sorted(layers_to_compact) if "+" in name
        )
        return updates.select(*self.key).union(changes.select(*self.key))

    def _sizes(self, df: DataFrame, num_partitions: int) -> dict[str, int]:
        return dict(
            df.groupBy(self._part(num_partitions).cast("string")).count().collect()
        )

    def _part(self, num_partitions: int) -> Column:
        return F.pmod(F.xxhash64(*self.key), num_partitions).cast("int")

    def _commit(self, staged: Snapshot) -> None:
        self.storage.commit(staged, staged.parts, staged.notes)


def _plan_compaction(
    layer_sizes: dict[str, int], incoming_sizes: dict[str, int], compaction_ratio: float
) -> tuple[dict[str, int], dict[str, int]]:
    """Return the row counts of the retained layers and of each partition's new top layer after compaction."""
    retained_sizes = dict(layer_sizes)
    new_sizes = dict(incoming_sizes)
    for partition in new_sizes:
        while (
            partition in retained_sizes
            and new_sizes[partition]
            >= compaction_ratio
            * retained_sizes[
                layer_below := _next_layer_name(partition, retained_sizes).removesuffix(
                    "+"
                )
            ]
        ):
            new_sizes[partition] += retained_sizes.pop(layer_below)
    return retained_sizes, new_sizes


def _next_layer_name(name: str, layers: Container[str]) -> str:
    return _next_layer_name(f"{name}+", layers) if name in layers else name
