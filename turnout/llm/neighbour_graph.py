"""Build a k-nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

Each vector keeps a list of the nearest neighbours seen so far, regardless of distance. The lists are initialised from
a few blocks formed by random-hyperplane locality-sensitive hashing (LSH). In each iteration, every vector is the *hub*
of a local join: its forward and reverse neighbours are compared pairwise, since a neighbour's neighbour is likely a
neighbour. Two near-duplicates that have never been compared are therefore found as soon as they share any neighbour.
A list that fills up with links (pairs that meet the similarity threshold) may be missing more, so its capacity doubles.

The graph is built on int8-quantized sketches. The quantization error is measured, and a pair is treated as a link
whenever the exact vectors could meet the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.errors import SettingsError
from turnout.llm.pivots import cosines_to_angles
from turnout.llm.text import to_list_array
from turnout.llm.vectors import normalise_rows
from turnout.scale.batches import (
    Batches,
    find_group_starts,
    iter_groups,
    to_arrays,
    to_matrix,
    to_packed,
    align_batches_to_groups,
)
from turnout.scale.components import find_component_roots
from turnout.scale.joins import fits_broadcast, lookup_join, salted_join
from turnout.scale.ranking import add_row_numbers
from turnout.scale.workspace import (
    checkpoint,
    materialize_as_parquet,
    estimate_num_partitions,
)

SIGNATURE_BITS = 62
MAX_REVERSE_NEIGHBOURS_PER_JOIN = 96
COSINE_TOLERANCE = 1e-5
NEIGHBOUR_LIST_SCHEMA = "id long, entries array<struct<neighbour: long, cosine: float, fresh: boolean>>, bar float"


@dataclass(frozen=True)
class DescentSettings:
    """NN-descent settings. Two vectors are linked if their cosine similarity is at least ``threshold``.

    A neighbour list's capacity starts at ``neighbours`` and doubles up to ``max_neighbours``; vectors with more links
    than that are counted by ``turnout.llm.crowds``. Seeding compares blocks of ``block_rows`` over enough orderings
    that a pair exactly at the threshold is compared with a probability of about ``seed_recall``. NN-descent must then
    reach ``target_recall``, measured on ``audit_rows`` vectors.
    """

    threshold: float = 0.95
    neighbours: int = 8
    max_neighbours: int = 32
    block_rows: int = 1_024
    seed_recall: float = 0.8
    target_recall: float = 0.99
    audit_rows: int = 1_024
    seed: int = 42

    def __post_init__(self) -> None:
        if not all(
            0 < value < 1
            for value in (self.threshold, self.seed_recall, self.target_recall)
        ):
            raise SettingsError(
                "the threshold and the recalls must lie between 0 and 1"
            )
        if (
            not 0 < self.neighbours <= self.max_neighbours
            or self.block_rows < 2
            or self.audit_rows < 1
        ):
            raise SettingsError(
                "lists must have room to start, blocks need two vectors, and the audit needs one"
            )

    def orderings(self, num_rows: int) -> int:
        """Estimate the number of LSH orderings needed to reach ``seed_recall``.

        A pair shares a block if none of the hyperplanes needed to narrow the rows down to one block separates it.
        """
        num_hyperplanes = 1 + math.log2(max(1, num_rows / self.block_rows))
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** num_hyperplanes
        return max(
            2, math.ceil(math.log1p(-self.seed_recall) / math.log1p(-collision_prob))
        )


@dataclass(frozen=True)
class NeighbourListSettings:
    """Cosine thresholds for sketches: a pair may be a link at ``possible`` and is guaranteed to be at ``certain``."""

    settings: DescentSettings
    possible: float
    certain: float

    def best(
        self,
        ids: np.ndarray,
        neighbours: np.ndarray,
        cosines: np.ndarray,
        fresh: np.ndarray,
    ) -> pa.RecordBatch:
        """Deduplicate the candidates and select the top neighbours for each id.

        ``bar`` is the cosine that a later candidate must exceed, or 2 if the list is saturated with links. An entry
        stays fresh unless it has a duplicate that is not fresh. Ties go to the smaller neighbour id.
        """
        order = np.lexsort((fresh, neighbours, ids))
        is_duplicate = (ids[order[1:]] == ids[order[:-1]]) & (
            neighbours[order[1:]] == neighbours[order[:-1]]
        )
        order = np.delete(order, np.flatnonzero(is_duplicate) + 1)
        order = order[np.lexsort((-cosines[order], ids[order]))]
        unique_ids, starts, sizes = np.unique(
            ids[order], return_index=True, return_counts=True
        )

        link_counts = np.add.reduceat(cosines[order] >= self.possible, starts)
        doublings = np.frexp(link_counts // self.settings.neighbours)[1]
        capacity = np.minimum(
            self.settings.neighbours << doublings.astype(np.int64),
            self.settings.max_neighbours,
        )
        selected = order[np.arange(len(order)) < np.repeat(starts + capacity, sizes)]
        lengths = np.minimum(sizes, capacity)
        cutoffs = np.select(
            [link_counts >= capacity, sizes >= capacity],
            [2, cosines[order[starts + lengths - 1]]],
            -2,
        )
        entries = pa.StructArray.from_arrays(
            [neighbours[selected], cosines[selected], fresh[selected]],
            ["neighbour", "cosine", "fresh"],
        )
        return pa.record_batch(
            {
                "id": unique_ids,
                "entries": to_list_array(entries, lengths),
                "bar": cutoffs.astype(np.float32),
            }
        )


@dataclass(frozen=True)
class NeighbourGraph:
    """The ``sketches`` of ``count`` vectors, their neighbour ``lists``, and the ``blocks`` from each seeding round."""

    sketches: DataFrame
    count: int
    rules: NeighbourListSettings
    lists: DataFrame | None = None
    blocks: tuple[DataFrame, ...] = ()

    @classmethod
    def of(cls, vectors: DataFrame, settings: DescentSettings) -> "NeighbourGraph":
        """Create a graph with no neighbour lists from rows of ``id``, a unit ``vector`` and a ``planted`` flag."""
        sketches = checkpoint(
            vectors.mapInArrow(
                _quantize_vectors,
                "id long, planted boolean, sketch binary, error double",
            )
        )
        count, max_error = sketches.selectExpr(
            "count(*)", "coalesce(max(error), 0D)"
        ).first()
        angle = math.acos(settings.threshold)
        possible = math.cos(angle + 2 * max_error)
        certain = math.cos(max(0.0, angle - 2 * max_error))
        rules = NeighbourListSettings(
            settings, possible - COSINE_TOLERANCE, certain + COSINE_TOLERANCE
        )
        return cls(sketches.drop("error"), count, rules)

    def seeded(self) -> "NeighbourGraph":
        """Seed each vector's list from its LSH blocks. Each further round doubles the total number of orderings.

        Each ordering sorts all vectors by LSH signature and splits them into fixed-size blocks, so block size stays
        bounded no matter how many vectors are similar.
        """
        settings = self.rules.settings
        attempt = len(self.blocks)
        orderings = settings.orderings(self.count) << max(0, attempt - 1)
        compute_signatures = partial(
            _compute_lsh_signatures, orderings=orderings, seed=(settings.seed, attempt)
        )
        signatures = (
            self.sketches.mapInArrow(
                compute_signatures, "id long, signatures array<long>"
            )
            .selectExpr("id", "posexplode(signatures) AS (ordering, signature)")
            .selectExpr("*", f"hash(id, ordering, {attempt}) AS draw")
        )
        ranked = add_row_numbers(
            signatures, "place", ["signature", "draw", "id"], ["ordering"]
        )
        blocks = checkpoint(
            ranked.selectExpr(
                "id", "ordering", f"(place - 1) DIV {settings.block_rows} AS block"
            )
            .join(self.sketches, "id")
            .repartition(
                estimate_num_partitions(
                    signatures.sparkSession, self.count * orderings
                ),
                "ordering",
                "block",
            )
            .sortWithinPartitions("ordering", "block", "id")
            .mapInArrow(
                partial(_compare_blocks, rules=self.rules),
                f"{NEIGHBOUR_LIST_SCHEMA}, root long",
            )
        )
        return replace(self, blocks=(*self.blocks, blocks)).offered(blocks.drop("root"))

    def descended(self) -> "NeighbourGraph":
        """Run one NN-descent iteration of local joins.

        A hub with many reverse neighbours is salted across several joins, with its own list replicated to each.
        """
        lists = self.lists.join(self.sketches.drop("planted"), "id")
        member_columns = ("id", "sketch", "bar", "fresh")
        hub_entries = self.lists.filter("bar <= 1").selectExpr(
            "id AS hub", "inline(entries)"
        )
        forward_edges = hub_entries.selectExpr("hub", "neighbour AS id", "fresh")
        hot_keys = checkpoint(
            forward_edges.groupBy("id")
            .count()
            .filter(f"count > {MAX_REVERSE_NEIGHBOURS_PER_JOIN}")
        )
        join_counts = hot_keys.selectExpr(
            "id AS hub", f"ceil(count / {MAX_REVERSE_NEIGHBOURS_PER_JOIN}) AS joins"
        )
        can_broadcast = fits_broadcast(join_counts)

        def add_salt(members: DataFrame, salt_expr: str) -> DataFrame:
            with_counts = lookup_join(
                members, join_counts, ["hub"], "left", ["id"], small=can_broadcast
            ).fillna(1, ["joins"])
            return with_counts.selectExpr(
                "hub", *member_columns, f"{salt_expr} AS part"
            )

        forward = salted_join(
            forward_edges,
            lists.drop("entries"),
            ["id"],
            "inner",
            ["hub"],
            key_counts=hot_keys,
        )
        reverse = (
            lists.filter("bar <= 1")
            .selectExpr("*", "inline(entries)")
            .withColumnRenamed("neighbour", "hub")
        )
        members = add_salt(forward, "explode(sequence(0, joins - 1))").union(
            add_salt(reverse, "pmod(xxhash64(id), joins)")
        )
        num_partitions = estimate_num_partitions(
            members.sparkSession, self.count * self.rules.settings.neighbours
        )
        partitioned = members.repartition(
            num_partitions, "hub", "part"
        ).sortWithinPartitions("hub", "part", "id", F.desc("fresh"))
        return self.offered(
            partitioned.mapInArrow(
                partial(_run_local_joins, rules=self.rules), NEIGHBOUR_LIST_SCHEMA
            ),
            followed_up=True,
        )

    def offered(
        self, candidates: DataFrame, followed_up: bool = False
    ) -> "NeighbourGraph":
        """Merge candidate lists into the graph. If ``followed_up`` is set, existing entries are no longer fresh."""
        candidates = candidates.selectExpr("id", "entries", "false AS followed_up")
        if self.lists is not None:
            candidates = candidates.union(
                self.lists.select("id", "entries", F.lit(followed_up))
            )
        partitioned = candidates.repartition(
            estimate_num_partitions(candidates.sparkSession, self.count), "id"
        ).sortWithinPartitions("id")
        merged = partitioned.mapInArrow(
            partial(_merge_neighbour_lists, rules=self.rules), NEIGHBOUR_LIST_SCHEMA
        )
        # A checkpoint would keep Spark's size estimate, which each iteration's joins multiply until planning stalls.
        return replace(self, lists=materialize_as_parquet(merged, "neighbours"))

    def crowded(self) -> DataFrame:
        """Return the ``id`` of each vector whose list is saturated: full of links at maximum capacity."""
        return self.lists.filter("bar > 1").select("id")

    def links(self) -> DataFrame:
        """Return ``id``, ``neighbour``, ``fresh`` and ``certain`` for every entry that may be a link."""
        entries = self.lists.selectExpr("id", "inline(entries)").filter(
            F.col("cosine") >= self.rules.possible
        )
        return entries.select(
            "id",
            "neighbour",
            "fresh",
            (F.col("cosine") >= self.rules.certain).alias("certain"),
        )

    def fresh_share(self) -> float:
        """Return the fraction of links in unsaturated lists that the last iteration added."""
        return (
            replace(self, lists=self.lists.filter("bar <= 1"))
            .links()
            .selectExpr("avg(int(fresh))")
            .first()[0]
            or 0.0
        )


def _quantize_vectors(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = to_matrix(batch["vector"])
        quantized = np.rint(127 * vectors / np.abs(vectors).max(axis=1, keepdims=True))
        angular_error = cosines_to_angles(
            (vectors * normalise_rows(quantized)).sum(axis=1)
        )
        sketch_columns = {
            "sketch": to_packed(quantized.astype(np.int8)),
            "error": angular_error,
        }
        yield pa.record_batch(
            {"id": batch["id"], "planted": batch["planted"], **sketch_columns}
        )


def _decode_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return normalise_rows(to_matrix(batch["sketch"], np.int8).astype(np.float32))


def _compute_lsh_signatures(
    batches: Batches, orderings: int, seed: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    bit_weights = 1 << np.arange(SIGNATURE_BITS)
    for batch in batches:
        vectors, rng = _decode_unit_vectors(batch), np.random.default_rng(seed)
        hyperplanes = (
            rng.standard_normal((vectors.shape[1], SIGNATURE_BITS))
            for _ in range(orderings)
        )
        signatures = np.column_stack(
            [(vectors @ normals > 0) @ bit_weights for normals in hyperplanes]
        )
        yield pa.record_batch({"id": batch["id"], "signatures": to_arrays(signatures)})


def _compare_blocks(
    batches: Batches, rules: NeighbourListSettings
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's neighbours within its block, and its ``root``: the smallest id reachable by certain links."""
    for block in iter_groups(batches, ["ordering", "block"]):
        if (k := min(rules.settings.max_neighbours, block.num_rows - 1)) > 0:
            ids = block["id"].to_numpy()
            vectors = _decode_unit_vectors(block)
            is_real = ~np.asarray(block["planted"])
            cosines = vectors @ vectors.T
            np.fill_diagonal(cosines, -np.inf)
            left, right = np.nonzero(
                np.triu(cosines >= rules.certain) & is_real & is_real[:, None]
            )
            rows = np.repeat(np.arange(len(ids)), k)
            top_k = np.argpartition(cosines, -k)[:, -k:].ravel()
            lists = rules.best(
                ids[rows], ids[top_k], cosines[rows, top_k], np.ones(len(rows), bool)
            )
            yield lists.append_column(
                "root", pa.array(ids[find_component_roots(len(ids), left, right)])
            )


def _run_local_joins(
    batches: Batches, rules: NeighbourListSettings
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in a local join with at least one fresh member, vectorised across joins of equal size."""
    for batch in align_batches_to_groups(batches, ["hub", "part"]):
        members = batch.take(find_group_starts(batch, ["hub", "part", "id"]))
        ids, cutoffs, fresh = (
            np.asarray(members[name]) for name in ("id", "bar", "fresh")
        )
        vectors = _decode_unit_vectors(members)
        starts = find_group_starts(members, ["hub", "part"])
        candidates = []
        sizes = np.diff(starts, append=len(ids))
        for size in np.unique(sizes):
            rows = starts[sizes == size, None] + np.arange(size)
            cosines = vectors[rows] @ vectors[rows].transpose(0, 2, 1)
            is_new_pair = (fresh[rows, None] | fresh[rows[:, None]]) & ~np.eye(
                size, dtype=bool
            )
            join_idx, src, dst = np.nonzero(
                is_new_pair & (cosines > cutoffs[rows, None])
            )
            candidates.append(
                (
                    ids[rows[join_idx, src]],
                    ids[rows[join_idx, dst]],
                    cosines[join_idx, src, dst],
                )
            )
        src_ids, neighbours, cosines = map(
            np.concatenate, zip(*candidates, strict=True)
        )
        yield rules.best(src_ids, neighbours, cosines, np.ones(len(src_ids), bool))


def _merge_neighbour_lists(
    batches: Batches, rules: NeighbourListSettings
) -> Iterator[pa.RecordBatch]:
    """Merge candidates into one neighbour list per id.

    Each batch's last list carries over to the next batch, so an id's candidates need not all be in memory at once.
    """
    carryover = []
    for batch in batches:
        candidates = [
            _flatten_neighbour_lists(batch, np.asarray(batch["followed_up"])),
            *(_flatten_neighbour_lists(last, [False]) for last in carryover),
        ]
        lists = rules.best(*map(np.concatenate, zip(*candidates, strict=True)))
        carryover = [lists[-1:]]
        yield lists[:-1]
    yield from carryover


def _flatten_neighbour_lists(
    lists: pa.RecordBatch, followed_up: np.ndarray | list[bool]
) -> tuple[np.ndarray, ...]:
    parent_indices = np.repeat(
        np.arange(lists.num_rows), lists["entries"].value_lengths()
    )
    neighbours, cosines, fresh = map(np.asarray, lists["entries"].flatten().flatten())
    return (
        lists["id"].to_numpy()[parent_indices],
        neighbours,
        cosines,
        fresh & ~np.take(followed_up, parent_indices),
    )
