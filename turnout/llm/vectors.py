"""Prepare DataFrames of vectors for tasks that process each batch as a matrix."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.scale.joins import split_by_bloom_filter
from turnout.scale.workspace import checkpoint


@dataclass(frozen=True)
class Vectors:
    """A vector dataset. ``rows`` has one ``vector`` per unique ``id``, each of dimension ``width`` (at least 1)."""

    rows: DataFrame
    count: int
    width: int

    @classmethod
    def of(cls, df: DataFrame) -> "Vectors":
        """Deduplicate and checkpoint rows of ``id`` and ``vector``, then zero-pad the vectors to a common dimension.

        Rows with a null id, vector or vector element are dropped. For duplicate ids, the lexicographically largest
        vector is kept.
        """
        max_vector = F.expr(
            "max(IF(forall(vector, entry -> entry IS NOT NULL), vector, NULL)) AS vector"
        )
        by_id = df.filter("id IS NOT NULL").groupBy(
            F.col("id").cast("long").alias("id")
        )
        deduplicated = checkpoint(by_id.agg(max_vector).filter("vector IS NOT NULL"))
        count, width = deduplicated.selectExpr(
            "count(*)", "greatest(1, max(size(vector)))"
        ).first()
        padded = deduplicated.selectExpr(
            "id", f"concat(vector, array_repeat(0, {width} - size(vector))) AS vector"
        )
        return cls(padded, count, width)

    def sample(self, size: int, seed: int) -> pa.Table:
        """Collect at most ``size`` rows, sampled by a hash of their id."""
        return (
            self.thinned(2 * size + 32, seed)
            .orderBy(self._draw(seed), "id")
            .limit(size)
            .toArrow()
        )

    def thinned(self, size: int, seed: int) -> DataFrame:
        """Sample about ``size`` rows. For a given seed, each sample is a superset of any smaller one."""
        return self.rows.filter(self._draw(seed) < size)

    def near(self, ids: DataFrame) -> DataFrame:
        """Prefilter rows with a Bloom filter on ``ids`` so that joining to them does not shuffle all vectors.

        The result may include false positives.
        """
        return split_by_bloom_filter(self.rows, ids, ["id"])[0]

    def _draw(self, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id"), max(1, self.count))


def finite_vector_or_null(vector_col: str) -> Column:
    """Cast a vector to doubles, returning null if any element is null, infinite or NaN."""
    vector = F.col(vector_col).cast("array<double>")
    return F.when(F.forall(vector, lambda x: F.abs(x) < float("inf")), vector)


def dot_product(left: str, right: str) -> str:
    """Build a SQL expression for the inner product of two arrays of doubles."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (a, b) -> a + b)"


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
