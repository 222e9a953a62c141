"""Exact top-k search by inner product, implemented as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

The join uses angular distance. An inner product is the cosine of the angle multiplied by both vector norms.

1. Every query and data vector is assigned to the cell of its nearest pivot. The pivots are centroids of the data.
2. Each query is first run against a bounded sample of its own cell. A data vector can beat the resulting k-th score
   only within a certain angle of the query, which depends on the vector's norm. A cell's summary holds the centre of
   its queries and, for each norm band, the maximum sum of that angle and a query's angle to the centre. By the
   triangle inequality, data vectors farther from the centre can be pruned for that cell.
3. Neighbouring cells are packed into logical partitions (the ``district`` column), and each data vector is replicated
   only to the partitions that may need it.
4. Each task processes a bounded subset of a partition's queries and a bounded slice of its data. It scans the data
   cell by cell and skips the queries whose top k a cell cannot improve.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.errors import SettingsError
from turnout.llm.pivots import (
    ANGLE_TOLERANCE,
    cosines_to_angles,
    fit_kmeans_pivots,
    cogroup_by_tile,
    find_nearest_pivots,
    split_into_blocks,
)
from turnout.llm.text import to_list_array
from turnout.llm.vectors import Vectors, finite_vector_or_null, normalise_rows
from turnout.scale.batches import Batches, to_arrays, to_matrix
from turnout.scale.workspace import checkpoint

SAMPLES_PER_CELL = 1_000
NORM_BANDS = 8
QUERIES_PER_TASK = 4_096
ENTRIES_PER_SLICE = 1 << 20
BLOCK_ROWS = 512
ROUNDING_TOLERANCE = 1e-6
NO_SCORE = -(2**63) + 1
HIT_COLUMNS = "query_id long, vec_id long, score long"


def quantise(vector: str, scale: int) -> Column:
    """Quantise each element to ``floor(scale * x)`` using doubles. Return null if any is null or non-finite."""
    return F.transform(finite_vector_or_null(vector), lambda x: F.floor(x * scale))


@dataclass(frozen=True)
class CellSummaries:
    """Each cell's query count and centre, plus the angular radius per norm band that contains all its top-k hits."""

    sizes: np.ndarray
    centres: np.ndarray
    bands: np.ndarray
    bounds: np.ndarray

    def needed(self, vectors: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the cells for which each data vector is a candidate."""
        band_indices = np.searchsorted(self.bands, np.linalg.norm(vectors, axis=1))
        return (
            cosines_to_angles(normalise_rows(vectors) @ self.centres.T)
            <= self.bounds[band_indices]
        )


def top_k_join(
    queries: DataFrame, data: DataFrame, k: int, seed: int = 42
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's ``k`` highest inner products.

    Both inputs have an ``id`` and an integer ``vector``, so scores are exact; see ``quantise``. Data vectors with the
    query's own id are excluded, ties are broken by ascending id, and a query with fewer than ``k`` candidates returns
    them all. Rows with a null id, vector or vector element are dropped. Shorter vectors are zero-padded, and rows are
    deduplicated by id. Other columns are ignored regardless of name. If either input is empty, so is the result.

    Raises ``SettingsError`` if the vector norms are large enough that a score could overflow a long.
    """
    if k < 1:
        raise SettingsError("k must be at least 1")
    query_vectors, data_vectors = (
        Vectors.of(df.selectExpr("id", "CAST(vector AS array<long>)"))
        for df in (queries, data)
    )
    if not (query_vectors.count and data_vectors.count):
        return _select_top_k(data.sparkSession.createDataFrame([], HIT_COLUMNS), k)
    return _search(query_vectors, data_vectors, k, seed)


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search(queries: Vectors, data: Vectors, k: int, seed: int) -> DataFrame:
    bands = _compute_norm_bands(data)
    if max(1, bands[-1]) * max(1, _compute_norm_bands(queries)[-1]) >= 2.0**63:
        raise SettingsError(
            "inner products may exceed 64 bits; quantise the vectors more coarsely"
        )
    pivots = fit_kmeans_pivots(data, math.isqrt(data.count), seed, least_members=k + 1)
    schema = "id long, vector array<long>, cell long"

    def assign_cells(df: DataFrame) -> DataFrame:
        return df.mapInArrow(partial(_place, pivots=pivots), schema)

    def find_top_k(
        query_df: DataFrame, candidate_df: DataFrame, join_key: str
    ) -> DataFrame:
        tiles = cogroup_by_tile(
            query_df,
            candidate_df,
            join_key,
            QUERIES_PER_TASK,
            math.ceil(ENTRIES_PER_SLICE / data.width),
        )
        return _select_top_k(
            tiles.applyInArrow(
                lambda query_table, candidate_table: _search_partition(
                    query_table, candidate_table, k
                ),
                HIT_COLUMNS,
            ),
            k,
        )

    assigned_queries = checkpoint(assign_cells(queries.rows))
    samples_per_cell = max(SAMPLES_PER_CELL, 4 * k)
    data_sample = _sample_per_cell(
        checkpoint(
            assign_cells(data.thinned(8 * samples_per_cell * len(pivots), seed))
        ),
        samples_per_cell,
    )
    summaries = _summarise_cells(
        assigned_queries,
        find_top_k(assigned_queries, data_sample, "cell").filter(f"rank = {k}"),
        pivots.shape,
        bands,
    )

    cell_partitions = _assign_cell_partitions(summaries.sizes, pivots)
    route = partial(
        _route_data, pivots=pivots, summaries=summaries, districts=cell_partitions
    )
    routed = checkpoint(data.rows.mapInArrow(route, f"{schema}, districts array<long>"))
    partition_expr = f"array({', '.join(f'{partition_id}L' for partition_id in cell_partitions)})[cell] AS district"
    replicated = routed.selectExpr(
        "id", "vector", "cell", "explode(districts) AS district"
    )
    return find_top_k(
        assigned_queries.selectExpr("id", "vector", "cell", partition_expr),
        replicated,
        "district",
    )


def _sample_per_cell(df: DataFrame, size: int) -> DataFrame:
    """Sample up to about ``size`` rows per cell for the first pass. The broadcast has at most one row per pivot."""
    strides = F.broadcast(
        df.groupBy("cell").agg(F.expr(f"ceil(count(*) / {size}) AS stride"))
    )
    return df.join(strides, "cell").filter("pmod(hash(id), stride) = 0").drop("stride")


def _compute_norm_bands(vectors: Vectors) -> np.ndarray:
    """Return the upper bounds of roughly equal-frequency norm bands. The last bound exceeds the maximum norm."""
    norms = vectors.rows.selectExpr(
        "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS length"
    )
    quantiles = F.percentile_approx(
        "length", [band / NORM_BANDS for band in range(1, NORM_BANDS)], 100
    )
    return np.append(*norms.select(quantiles, F.max("length")).first()) * (
        1 + ROUNDING_TOLERANCE
    )


def _resize(vectors: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad queries to the data's dimension. Truncated elements would only be multiplied by zero."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))


def _place(batches: Batches, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for block in split_into_blocks(batches):
        cells, _ = find_nearest_pivots(
            normalise_rows(_resize(to_matrix(block["vector"]), pivots.shape[1])), pivots
        )
        yield block.append_column("cell", pa.array(cells))


def _summarise_cells(
    queries: DataFrame,
    kth_hits: DataFrame,
    pivot_shape: tuple[int, int],
    bands: np.ndarray,
) -> CellSummaries:
    """Summarise each cell's queries, collecting one row per pivot matrix element and one per cell to the driver."""
    sizes = np.zeros(pivot_shape[0], np.int64)
    centres = np.zeros(pivot_shape)
    bounds = np.full((len(bands), pivot_shape[0]), -1.0)
    entries = queries.selectExpr(
        "cell", f"posexplode(slice(vector, 1, {pivot_shape[1]})) AS (axis, entry)"
    )
    sums = (
        entries.groupBy("cell", "axis")
        .agg(F.count("*"), F.expr("sum(double(entry))"))
        .toArrow()
    )
    cells, axes, counts, totals = map(np.asarray, sums.columns)
    sizes[cells], centres[cells, axes] = counts, totals

    scored = queries.join(
        kth_hits.selectExpr("query_id AS id", "score"), "id", "left"
    ).fillna(0, ["score"])
    centres = normalise_rows(centres)
    radii = scored.mapInArrow(
        partial(_compute_search_radii, centres=centres, bands=bands),
        "cell long, by array<double>",
    )
    for cell, *max_radii in (
        radii.groupBy("cell")
        .agg(*(F.expr(f"max(by[{n}])") for n in range(len(bands))))
        .collect()
    ):
        bounds[:, cell] = max_radii
    return CellSummaries(sizes, centres, bands, bounds + ANGLE_TOLERANCE)


def _compute_search_radii(
    batches: Batches, centres: np.ndarray, bands: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """For each query and band, bound the angle from the cell centre at which a vector can reach the k-th score."""
    for batch in batches:
        vectors = _resize(to_matrix(batch["vector"]), centres.shape[1])
        scores = to_matrix(batch["score"])
        centre_angles = cosines_to_angles(
            (normalise_rows(vectors) * centres[batch["cell"].to_numpy()]).sum(
                axis=1, keepdims=True
            )
        )
        upper_bounds = np.maximum(
            1, np.linalg.norm(vectors, axis=1, keepdims=True) * bands
        )
        radii = np.select(
            [scores <= 0, scores <= upper_bounds],
            [np.pi, centre_angles + cosines_to_angles(scores / upper_bounds)],
            -1.0,
        )
        yield pa.record_batch({"cell": batch["cell"], "by": to_arrays(radii)})


def _assign_cell_partitions(query_counts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Pack cells into partitions in nearest-neighbour order, targeting at most ``QUERIES_PER_TASK`` queries each."""
    cell_partitions = np.zeros(len(query_counts), np.int64)
    unassigned = np.flatnonzero(query_counts)
    cell = unassigned[0]
    partition_id = 0
    partition_size = 0
    while len(unassigned):
        cell = unassigned[(pivots[unassigned] @ pivots[cell]).argmax()]
        if partition_size and partition_size + query_counts[cell] > QUERIES_PER_TASK:
            partition_id, partition_size = partition_id + 1, 0
        cell_partitions[cell], partition_size, unassigned = (
            partition_id,
            partition_size + query_counts[cell],
            unassigned[unassigned != cell],
        )
    return cell_partitions


def _route_data(
    batches: Batches,
    pivots: np.ndarray,
    summaries: CellSummaries,
    districts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    membership = np.eye(districts.max() + 1, dtype=np.float32)[districts]
    for block in _place(batches, pivots):
        partition_mask = summaries.needed(to_matrix(block["vector"])) @ membership > 0
        target_partitions = to_list_array(
            np.nonzero(partition_mask)[1], partition_mask.sum(axis=1)
        )
        yield block.append_column("districts", target_partitions).filter(
            partition_mask.any(axis=1)
        )


def _search_partition(
    query_table: pa.Table, candidate_table: pa.Table, k: int
) -> pa.Table:
    query_ids = query_table["id"].to_numpy()
    best_scores = np.full((len(query_ids), k), NO_SCORE)
    best_ids = np.zeros((len(query_ids), k), np.int64)
    if len(query_ids) and candidate_table.num_rows:
        ids = candidate_table["id"].to_numpy()
        data = to_matrix(candidate_table["vector"])
        queries = _resize(to_matrix(query_table["vector"]), data.shape[1])
        query_norms = np.linalg.norm(queries, axis=1)
        max_scores = query_norms * np.linalg.norm(data, axis=1).max()
        # Matrix multiplication is much faster with doubles than integers, and exact while all sums fit in 53 bits.
        if max_scores.max() < 2.0**52:
            queries = queries.astype(np.float64)
            data = data.astype(np.float64)
        for rows in _cell_blocks(
            candidate_table["cell"].to_numpy(), query_table["cell"].to_numpy()
        ):
            block = data[rows]
            centre = data[rows].mean(axis=0)
            upper_bounds = (
                queries @ centre
                + query_norms * np.linalg.norm(block - centre, axis=1).max()
            )
            active_queries = np.flatnonzero(
                upper_bounds + ROUNDING_TOLERANCE * max_scores >= best_scores[:, -1]
            )
            scores = (queries[active_queries] @ block.T).astype(np.int64)
            scores[query_ids[active_queries, None] == ids[rows]] = NO_SCORE
            query_indices, candidate_indices = np.nonzero(
                scores >= best_scores[active_queries, -1:]
            )
            _merge_top_k(
                best_scores,
                best_ids,
                active_queries[query_indices],
                scores[query_indices, candidate_indices],
                ids[rows][candidate_indices],
            )
    is_hit = best_scores > NO_SCORE
    return pa.table(
        {
            "query_id": query_ids[np.nonzero(is_hit)[0]],
            "vec_id": best_ids[is_hit],
            "score": best_scores[is_hit],
        }
    )


def _cell_blocks(cells: np.ndarray, query_cells: np.ndarray) -> Iterator[np.ndarray]:
    """Yield blocks of row indices per cell. Query cells come first, as they raise the pruning threshold the most."""
    order = np.lexsort((cells, ~np.isin(cells, query_cells)))
    for rows in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
        yield from np.array_split(rows, math.ceil(len(rows) / BLOCK_ROWS))


def _merge_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    query_indices: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Merge scored candidates into each query's sorted top-k list, in place."""
    k = best_scores.shape[1]
    affected_queries = np.unique(query_indices)
    query_indices = np.append(query_indices, np.repeat(affected_queries, k))
    scores = np.append(scores, best_scores[affected_queries])
    ids = np.append(ids, best_ids[affected_queries])
    order = np.lexsort((ids, -scores, query_indices))
    top_k_indices = order[
        np.searchsorted(query_indices[order], affected_queries)[:, None] + np.arange(k)
    ]
    best_scores[affected_queries], best_ids[affected_queries] = (
        scores[top_k_indices],
        ids[top_k_indices],
    )
