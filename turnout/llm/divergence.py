"""Measure term distribution divergence between corpus sources and find each source's most distinctive terms.

An *origin* is a (language, source) pair. It assigns each term in its language's vocabulary a smoothed probability in
parts per billion, ``p = 1 + floor(SCALE * (count + 1) / (N + V))``, where V is the vocabulary size and N is the
origin's total count of vocabulary terms. The chi-square divergence of ``p`` from ``q`` is
``floor((p - q)² / q)``. All calculations use exact integer arithmetic.

Origins are compared using hash-consed segment trees of their counts; see ``turnout.llm.count_trees``. Each language's
terms are partitioned into segments and its origins into blocks. A task builds the subtrees for two blocks over one
segment, so its size does not grow with the vocabulary or with source skew. Spark aggregates the upper tree levels.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.errors import SettingsError
from turnout.llm.count_trees import Forest
from turnout.llm.term_counts import COUNT_COLUMNS, count_terms
from turnout.llm.text import sanitise_text
from turnout.scale.joins import fits_broadcast, lookup_join
from turnout.scale.workspace import checkpoint, materialize_as_parquet

SCALE = 1_000_000_000
SEGMENT_TERMS = 15_000
BLOCK_ORIGINS = 32
TILE_KEYS = ("language", "segment", "low", "high")
DIVERGENCE_SCHEMA = "origin long, other long, value long"


@dataclass(frozen=True)
class AuditSettings:
    """Minimum document frequency per language (``min_documents``) and terms reported per origin (``top_terms``)."""

    min_documents: int = 3
    top_terms: int = 200

    def __post_init__(self) -> None:
        if self.min_documents < 1 or self.top_terms < 0:
            raise SettingsError(
                "a term needs at least one document, and the number of top terms cannot be negative"
            )


DEFAULT_SETTINGS = AuditSettings()


def audit_sources(
    docs: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, ranked by descending divergence.

    In ``pair`` rows, the item is another source in the same language and the value is the divergence from that source,
    summed over the vocabulary (0 if it is empty). In ``term`` rows, the item is a term that occurs in the source with
    a higher probability than in the language overall, and the value is the divergence from that overall probability.

    Null text, language and source values are treated as empty strings. Sources with no terms are still compared. Long
    texts are not truncated, and duplicate rows count as separate documents. Ties are broken by item in UTF-8 order.
    Other columns are ignored regardless of name, and empty input produces empty output.
    """
    rows = docs.select(
        *(sanitise_text(name).alias(name) for name in ("lang", "source", "text"))
    )
    origin_ids = _assign_origin_ids(rows)
    broadcast_ids = fits_broadcast(origin_ids)
    docs_with_ids = lookup_join(
        rows, origin_ids, ["lang", "source"], "inner", ["text"], small=broadcast_ids
    )
    counts = _count_frequent_terms(
        docs_with_ids.select("language", "origin", "text"), settings.min_documents
    )
    origins = _add_origin_totals(origin_ids, counts)
    broadcast_origins = fits_broadcast(origins)

    def rank_by_value(df: DataFrame, part: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("origin").orderBy(F.desc("value"), "item")
        )
        return df.select(
            "origin", F.lit(part).alias("part"), "item", "value", rank.alias("rank")
        )

    counts_with_totals = lookup_join(
        counts,
        origins.drop("language"),
        ["origin"],
        "inner",
        ["term"],
        small=broadcast_origins,
    )
    other_sources = origins.selectExpr("origin AS other", "source AS item")
    pairs = lookup_join(
        _compute_pair_divergence(counts_with_totals, origins),
        other_sources,
        ["other"],
        "inner",
        ["origin"],
        small=broadcast_origins,
    )
    top_terms = rank_by_value(
        _compute_term_divergence(counts_with_totals), "term"
    ).filter(F.col("rank") <= settings.top_terms)
    report = lookup_join(
        rank_by_value(pairs, "pair").union(top_terms),
        origin_ids,
        ["origin"],
        "inner",
        ["item"],
        small=broadcast_ids,
    )
    return report.select("lang", "source", "part", "item", "value", "rank")


def _assign_origin_ids(rows: DataFrame) -> DataFrame:
    """Assign numeric ``origin`` and ``language`` ids to each distinct (``lang``, ``source``) pair."""
    origins = checkpoint(
        rows.select("lang", "source")
        .distinct()
        .withColumn("origin", F.monotonically_increasing_id())
    )
    languages = origins.groupBy("lang").agg(F.min("origin").alias("language"))
    return checkpoint(lookup_join(origins, languages, ["lang"], "inner", ["source"]))


def _count_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Count terms that meet ``min_documents``, per origin (``occurrences``) and per language (``overall``).

    ``leads`` flags exactly one row per language and term.
    """
    term_window = "OVER (PARTITION BY language, term)"
    counts = (
        texts.mapInArrow(count_terms, COUNT_COLUMNS)
        .repartition("language", "term")
        .groupBy("language", "term", "origin")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("documents").alias("documents"),
        )
        .selectExpr(
            "language",
            "term",
            "origin",
            "occurrences",
            f"sum(occurrences) {term_window} AS overall",
            f"origin = min(origin) {term_window} AS leads",
            f"sum(documents) {term_window} AS documents",
        )
    )
    return materialize_as_parquet(
        counts.filter(F.col("documents") >= min_documents).drop("documents"), "terms"
    )


def _add_origin_totals(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each origin's ``mass`` (N + V) and its language's mass, vocabulary size, and segment and block counts."""
    totals = counts.groupBy("origin").agg(
        F.expr("sum(occurrences) AS size"), F.expr("count_if(leads) AS led")
    )
    origins = checkpoint(names.join(totals, "origin", "left").fillna(0))
    languages = origins.groupBy("language").agg(
        F.expr("sum(led) AS kept"),
        F.expr("sum(size) + sum(led) AS overall_mass"),
        F.expr(f"greatest(1, ceil(sum(led) / {SEGMENT_TERMS})) AS segments"),
        F.expr(f"ceil(count(*) / {BLOCK_ORIGINS}) AS blocks"),
    )
    joined = lookup_join(origins, languages, ["language"], "inner", ["origin"])
    return checkpoint(
        joined.withColumn("mass", F.expr("size + kept")).drop("lang", "size", "led")
    )


def _compute_term_divergence(counts_with_totals: DataFrame) -> DataFrame:
    def probability_expr(count_col: str, mass_col: str) -> str:
        decimal_expr = f"CAST({count_col} + 1 AS decimal(19)) * {SCALE} DIV {mass_col}"
        return f"1 + IF({count_col} < {2**63 // SCALE - 1}L, ({count_col} + 1) * {SCALE} DIV {mass_col}, {decimal_expr})"

    p = probability_expr("occurrences", "mass")
    q = probability_expr("overall", "overall_mass")
    probabilities = counts_with_totals.selectExpr(
        "origin", "term AS item", f"{p} AS p", f"{q} AS q"
    )
    return probabilities.filter("p > q").selectExpr(
        "origin", "item", "(p - q) * (p - q) DIV q AS value"
    )


def _compute_pair_divergence(
    counts_with_totals: DataFrame, origins: DataFrame
) -> DataFrame:
    def replicate_to_tiles(rows: DataFrame, *columns: str) -> DataFrame:
        replicated = rows.selectExpr(
            "*",
            "pmod(xxhash64(source), blocks) AS own",
            "explode(sequence(0, blocks - 1)) AS met",
        )
        key_exprs = (
            "language",
            "segment",
            "least(own, met) AS low",
            "greatest(own, met) AS high",
        )
        return replicated.selectExpr(*key_exprs, "origin", *columns)

    counts = replicate_to_tiles(
        counts_with_totals.selectExpr("*", "pmod(xxhash64(term), segments) AS segment"),
        "term",
        "occurrences",
    )
    origin_segments = origins.selectExpr(
        "*", "explode(sequence(0, segments - 1)) AS segment"
    )
    members = replicate_to_tiles(
        origin_segments, "own", "mass", "IF(segment = 0, kept, 0) AS kept"
    )
    tiles = counts.groupBy(*TILE_KEYS).cogroup(members.groupBy(*TILE_KEYS))
    return (
        tiles.applyInArrow(_compute_tile_divergence, DIVERGENCE_SCHEMA)
        .groupBy("origin", "other")
        .agg(F.sum("value").alias("value"))
    )


def _compute_tile_divergence(counts: pa.Table, members: pa.Table) -> pa.Table:
    """Compute the divergence in both directions for each origin pair in a tile, over the tile's segment.

    A tile does not receive terms that none of its origins use. To account for them, the first segment computes a
    baseline with a zero count for every vocabulary term, and each segment adds its leaves' difference from that.
    """
    members = members.sort_by("origin")
    origins, blocks, masses = (
        members[name].to_numpy() for name in ("origin", "own", "mass")
    )
    left, right = np.triu_indices(len(origins), 1)
    if members["low"][0] != members["high"][0]:
        left, right = np.compress(blocks[left] != blocks[right], [left, right], axis=1)
    forest = Forest.grow(_build_count_vectors(counts, origins))
    # Python integers avoid overflow, and there are few distinct counts. The trailing zero is for unused terms.
    scaled_counts = SCALE * (np.append(forest.counts, 0).astype(object) + 1)
    probabilities = 1 + (scaled_counts // np.maximum(masses, 1)[:, None]).astype(
        np.int64
    )

    def chi_square(
        left_idx: np.ndarray,
        right_idx: np.ndarray,
        left_leaf: np.ndarray,
        right_leaf: np.ndarray,
    ) -> np.ndarray:
        p = probabilities[left_idx, left_leaf]
        q = probabilities[right_idx, right_leaf]
        return np.column_stack([(p - q) ** 2 // q, (p - q) ** 2 // p])

    baseline_weight = members["kept"][0].as_py() - forest.leaves
    divergences = forest.compare(
        left, right, chi_square
    ) + baseline_weight * chi_square(left, right, -1, -1)
    origin_ids = origins[np.append(left, right)]
    other_ids = origins[np.append(right, left)]
    return pa.table(
        {"origin": origin_ids, "other": other_ids, "value": divergences.T.ravel()}
    )


def _build_count_vectors(counts: pa.Table, origins: np.ndarray) -> np.ndarray:
    """Build one count vector per origin, ordering terms by descending frequency so similar counts share subtrees."""
    encoded_terms = counts["term"].combine_chunks().dictionary_encode()
    occurrences = counts["occurrences"].to_numpy()
    vectors = np.zeros((len(origins), len(encoded_terms.dictionary)), np.int64)
    vectors[
        np.searchsorted(origins, counts["origin"].to_numpy()),
        encoded_terms.indices.to_numpy(),
    ] = occurrences
    return vectors[:, np.lexsort((vectors.argmax(axis=0), -vectors.sum(axis=0)))]
