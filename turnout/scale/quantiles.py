"""Exact quantiles over groups of any size.

Rows are first counted by group and value, using map-side partial aggregation. For a low-cardinality
column, such as head counts, this makes even the largest group small enough for one window partition.
Otherwise the counts are ranked across tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.scale.ranking import running_total

FEW_VALUES = 100_000


def has_low_cardinality(df: DataFrame, column: str) -> bool:
    """Return whether ``column`` has few enough distinct values overall to rank any group in a single task."""
    return df.select(low_cardinality_expr(column)).first()[0]


def low_cardinality_expr(column: str) -> Column:
    """Return the ``has_low_cardinality`` check as an expression that can be combined with other aggregates."""
    return F.expr(f"approx_count_distinct({column}, 0.2) <= {FEW_VALUES}")


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    ranks: Mapping[str, str],
    weight: str = "1",
    few_values: bool | None = None,
) -> DataFrame:
    """Return each group's ``size``, the ``total`` of its values, and the value at each named rank.

    Ranks are zero-based SQL expressions in terms of ``size``. ``weight`` is each row's frequency weight. Keys
    may be null; null values are skipped. ``few_values`` is an optional precomputed ``has_low_cardinality`` result.
    """
    counts = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(*keys, column)
        .agg(F.expr(f"sum({weight}) AS times"))
    )
    if has_low_cardinality(df, column) if few_values is None else few_values:
        frame = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {column} ROWS BETWEEN UNBOUNDED PRECEDING AND"
        ranked = counts.selectExpr(
            "*",
            f"sum(times) {frame} CURRENT ROW) AS running_total",
            f"sum(times) {frame} UNBOUNDED FOLLOWING) AS size",
        )
    else:
        ranked = running_total(counts, "times", [column], keys).withColumnRenamed(
            "group_total", "size"
        )
    rank_exprs = [
        f"min(IF(running_total > {rank}, {column}, NULL)) AS {name}"
        for name, rank in ranks.items()
    ]
    return ranked.groupBy(*keys, "size").agg(
        *map(F.expr, [f"sum(times * {column}) AS total", *rank_exprs])
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    weight: str = "1",
    few_values: bool | None = None,
) -> DataFrame:
    """Return each group's ``size``, the ``total`` of its values, and each named quantile, linearly interpolated."""
    positions = {
        name: f"(size - 1) * {probability!r}D"
        for name, probability in quantiles.items()
    }
    ranks = {
        f"{name}_{func}": f"{func}({pos})"
        for name, pos in positions.items()
        for func in ("floor", "ceil")
    }
    exprs = [
        f"{name}_floor + ({name}_ceil - {name}_floor) * ({pos} % 1) AS {name}"
        for name, pos in positions.items()
    ]
    return order_statistics(df, keys, column, ranks, weight, few_values).selectExpr(
        *keys, "size", "total", *exprs
    )
