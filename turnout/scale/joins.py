"""Joins between a large table and a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 20_000
MAX_SALTS = 4_096
MAX_SALTED_KEYS = 10_000
FILTER_WORDS = 1 << 19


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    spread_by: Sequence[str] = ("session_id",),
    key_counts: DataFrame | None = None,
    small: bool | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` with a broadcast join if the lookup is small enough, otherwise a salted join.

    ``how`` is inner, left, left_semi or left_anti. The lookup is evaluated twice, so materialize an expensive one
    first, or pass a precomputed ``is_within_broadcast_limit`` result as ``small``. Hot keys cannot be detected
    in a streaming DataFrame, so join its micro-batches instead.
    """
    if fits_broadcast(lookup_df) if small is None else small:
        return rows.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(rows, lookup_df, join_keys, how, spread_by, key_counts)


def split_by_bloom_filter(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches and definite non-matches in ``other_df``, without shuffling ``rows``.

    The Bloom filter has ``FILTER_WORDS`` words, which bounds the broadcast size regardless of the number of keys. Its
    false positive rate is under 1% for a million keys, and about 7% for five million.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 12), {FILTER_WORDS})")
    mask_sql = f"(shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(shiftright({hash_sql}, 6) & 63)))"
    bloom_filter = other_df.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({mask_sql}) AS _bits")
    )
    probed_df = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.expr(f"(_bits & {mask_sql}) <=> {mask_sql}")
    return probed_df.filter(might_match).select(*rows.columns), probed_df.filter(
        ~might_match
    ).select(*rows.columns)


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan ``rows`` to check whether they fit in ``BROADCAST_BYTES``. Array and map contents are not measured."""
    return is_within_broadcast_limit(
        rows.selectExpr(f"sum({row_size_sql(rows)})").first()[0]
    )


def is_within_broadcast_limit(size: int | None) -> bool:
    """Return whether ``size``, the sum of ``row_size_sql`` over a table, is small enough to broadcast."""
    return (size or 0) <= BROADCAST_BYTES


def row_size_sql(rows: DataFrame) -> str:
    """Build a SQL expression that estimates each row's size in bytes."""
    return " + ".join(["32L", *(_field_size_sql(field, "") for field in rows.schema)])


def _field_size_sql(field: StructField, prefix: str) -> str:
    path = f"{prefix}`{field.name}`"
    if isinstance(field.dataType, StructType):
        return " + ".join(
            [
                "16",
                *(_field_size_sql(subfield, f"{path}.") for subfield in field.dataType),
            ]
        )
    if isinstance(field.dataType, StringType):
        return f"16 + coalesce(octet_length({path}), 0)"
    return "8"


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    spread_by: Sequence[str] = ("session_id",),
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key across tasks and replicates its lookup row for every salt.

    The salt is a hash of ``spread_by``, so it is deterministic across task retries. Only the top
    ``MAX_SALTED_KEYS`` hot keys are salted, which bounds the broadcast key list. Any remaining hot key has under
    1 / ``MAX_SALTED_KEYS`` of the rows and is joined unsalted.

    Detecting hot keys requires a scan of ``rows``. If that is expensive, pass ``key_counts``: the join keys
    with an approximate row ``count``. It affects only the partitioning, never the result.
    """
    key_hash = F.xxhash64(*join_keys)
    hot_keys = F.broadcast(
        (rows.groupBy(*join_keys).count() if key_counts is None else key_counts)
        .filter(f"count > {ROWS_PER_SALT}")
        .groupBy(key_hash.alias("_key"))
        .agg(F.expr("sum(count) AS count"))
        .orderBy(F.desc("count"), "_key")
        .limit(MAX_SALTED_KEYS)
        .selectExpr(
            "_key", f"least(ceil(count / {ROWS_PER_SALT}), {MAX_SALTS}) AS _salts"
        )
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = df.withColumn("_key", key_hash).join(
            hot_keys, "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", F.expr(salt_sql)).drop(
            "_key", "_salts"
        )

    salted_df = add_salt(
        rows, f"pmod(xxhash64({', '.join(spread_by)}), coalesce(_salts, 1))"
    )
    replicated_df = add_salt(
        lookup_df, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )
