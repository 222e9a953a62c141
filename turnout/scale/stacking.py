"""Stack several grouping sets of one table so that they share a single scan and shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Grains = Mapping[str, Sequence[str]]


def grain_keys(grains: Grains) -> list[str]:
    """Return the distinct grouping columns across all grains, in order of first use."""
    return list(dict.fromkeys(key for keys in grains.values() for key in keys))


def stack_grains(df: DataFrame, grains: Grains, carry: Sequence[str]) -> DataFrame:
    """Repeat each row for every grain whose keys are all non-null, adding ``grain`` and nulling the other keys."""
    has_grain_keys = " OR ".join(
        "("
        + " AND ".join([f"grain = {grain!r}", *(f"{key} IS NOT NULL" for key in keys)])
        + ")"
        for grain, keys in grains.items()
    )

    def mask_key(key: str) -> str:
        grains_with_key = ", ".join(
            repr(grain) for grain, keys in grains.items() if key in keys
        )
        return f"IF(grain IN ({grains_with_key}), {key}, NULL) AS {key}"

    return (
        df.withColumn(
            "grain", F.expr(f"explode(array({', '.join(map(repr, grains))}))")
        )
        .filter(has_grain_keys)
        .selectExpr("grain", *map(mask_key, grain_keys(grains)), *carry)
    )


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into ``name_col`` and ``value_col``, dropping null values."""
    return df.unpivot(list(carry), list(columns), name_col, value_col).filter(
        f"{value_col} IS NOT NULL"
    )
