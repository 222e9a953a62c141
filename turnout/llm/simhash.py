"""Group near-duplicate documents by the SimHash fingerprints of their word shingles."""

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from turnout.errors import SettingsError
from turnout.llm.text import map_texts
from turnout.llm.vantage_points import hamming_pairs
from turnout.scale.components import connected_components
from turnout.scale.joins import lookup_join, split_by_bloom_filter
from turnout.scale.ranking import get_latest_versions
from turnout.scale.workspace import checkpoint

SHINGLES_PER_BATCH = (1 << 16) - 1


@dataclass(frozen=True)
class SimHashSettings:
    """Shingle size in words, maximum Hamming distance (inclusive) between matching fingerprints, and hash seed."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 64:
            raise SettingsError(
                "shingles need a word, and the bit distance must lie between 0 and 64"
            )


DEFAULT_SETTINGS = SimHashSettings()


def simhash(text: Column | str, settings: SimHashSettings = DEFAULT_SETTINGS) -> Column:
    """Compute the 64-bit SimHash fingerprint of each full text, as a long.

    Texts are ASCII-lowercased and split into words on ASCII whitespace. A shingle is its words joined by spaces; a
    text shorter than the shingle size forms a single shingle. A fingerprint bit is set if it is set in more than half
    of the shingles' XXH64 hashes, counting duplicates. Null texts and texts with no words have fingerprint 0.
    """
    return map_texts(partial(_compute_fingerprints, settings=settings), text, "long")


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Only distinct fingerprints are searched, so exact duplicates add no search cost. Duplicate rows are preserved. Rows
    with a null ``doc_id`` are matched normally, but ``component_id`` is null only if the group has no other id. Other
    columns are ignored regardless of name, and empty input produces empty output.
    """
    hashed_df = _fingerprint_documents(docs, settings)
    grouped_df = lookup_join(
        hashed_df,
        _find_group_representatives(hashed_df, settings),
        ["fingerprint"],
        "inner",
        ["identity"],
    )
    return grouped_df.selectExpr(
        "identity.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest ``doc_id``, with all of its columns.

    The fingerprints identify the rows to deduplicate or drop. All other rows avoid the shuffle, apart from a few false
    positives from a size-bounded Bloom filter. Columns may have any names, and empty input produces empty output.
    """
    hashed_df = _fingerprint_documents(docs, settings)
    canonical_df = (
        _find_group_representatives(hashed_df, settings)
        .filter("leads")
        .selectExpr("leader AS identity", "true AS kept")
    )
    key_counts_df = (
        hashed_df.groupBy("identity").count().join(canonical_df, "identity", "left")
    )
    duplicates_df = checkpoint(key_counts_df.filter("count > 1 OR kept IS NULL"))
    rows_df = docs.select(
        _document_key(), F.struct("*").alias("row"), F.lit(0).alias("version")
    )
    candidates_df, unique_df = split_by_bloom_filter(
        rows_df, duplicates_df, ["identity"]
    )
    deduped_df = get_latest_versions(candidates_df, ["identity"], ["version"])
    return unique_df.union(
        deduped_df.join(duplicates_df.filter("kept IS NULL"), "identity", "left_anti")
    ).select("row.*")


def _document_key() -> Column:
    """Build a key that distinguishes rows by id and text hash, and sorts by id with nulls last."""
    return F.expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS digest) AS identity"
    )


def _fingerprint_documents(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    return checkpoint(
        docs.select(_document_key(), simhash("text", settings).alias("fingerprint"))
    )


def _find_group_representatives(
    hashed_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Map each distinct fingerprint to its group's representative, ``leader``, the smallest document key in the group.

    ``leads`` is true for the representative's own fingerprint.
    """
    min_keys_df = checkpoint(
        hashed_df.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    components_df = connected_components(
        hamming_pairs(min_keys_df, settings.max_distance)
    )
    members_df = checkpoint(
        min_keys_df.join(
            components_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    representatives_df = members_df.groupBy("root").agg(F.min("first").alias("leader"))
    assignments_df = lookup_join(
        members_df, representatives_df, ["root"], "inner", ["fingerprint"]
    )
    return min_keys_df.join(
        assignments_df.select("fingerprint", "leader"), "fingerprint", "left"
    ).selectExpr(
        "fingerprint",
        "coalesce(leader, first) AS leader",
        "leader IS NULL OR leader = first AS leads",
    )


def _compute_fingerprints(texts: list[str], settings: SimHashSettings) -> pa.Array:
    bits = np.array(
        [_majority_bits(text.encode().lower().split(), settings) for text in texts]
    )
    return pa.array(np.packbits(bits, axis=1).view("<i8").ravel())


def _majority_bits(words: list[bytes], settings: SimHashSettings) -> np.ndarray:
    shingles = zip(
        *(
            islice(words, i, None)
            for i in range(min(settings.shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(settings.seed))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return 2 * bit_counts > n_shingles
