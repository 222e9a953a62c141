"""Feature preparation: factor level counts, categorical encoding and numeric imputation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.numbers import finite_or_null
from turnout.model.design import CELL
from turnout.scale.joins import lookup_join
from turnout.scale.quantiles import exact_quantiles
from turnout.scale.ranking import add_row_numbers
from turnout.scale.stacking import grain_keys, unpivot_columns, stack_grains
from turnout.scale.workspace import checkpoint

FACTOR_CODES = {
    "month_code": ("model_month",),
    "cell_code": CELL,
    "room_code": ("room",),
    "time_code": ("hour_group", "weekday_group"),
}
NEGLIGIBLE_CHANCE = 1e-12


def factor_levels(sessions: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Count ``sessions`` per ``factor`` and ``level_value``."""
    unpivoted = unpivot_columns(sessions, factors, "factor", "level_value")
    return unpivoted.groupBy("factor", "level_value").agg(
        F.expr("count(*) AS sessions")
    )


def rare_factor_levels(
    sessions: DataFrame, factors: Sequence[str], miss_threshold: float = 0.01
) -> DataFrame:
    """Compute each level's ``miss_chance`` in an unconstrained full-size resample and flag ``rare`` levels."""
    total = sessions.count()
    miss_prob_sql = f"exp({total}L * log1p(-try_divide(sessions, {total}L)))"
    return (
        factor_levels(sessions, factors)
        .selectExpr(
            "*",
            f"IF({miss_prob_sql} >= {NEGLIGIBLE_CHANCE!r}D, {miss_prob_sql}, 0D) AS miss_chance",
        )
        .selectExpr("*", f"miss_chance > {miss_threshold!r}D AS rare")
    )


def encode_factors(
    sessions: DataFrame, encodings: Mapping[str, Sequence[str]] = FACTOR_CODES
) -> DataFrame:
    """Add a column per entry of ``encodings`` with the zero-based index of the session's level in sorted order.

    A multi-column entry is an interaction. Its levels are sorted by those columns, in the order they first
    appear in ``encodings``. Sessions with a null factor are dropped.
    """
    keys = grain_keys(encodings)
    sessions = sessions.dropna(subset=keys)
    levels = stack_grains(sessions, encodings, carry=[]).distinct()
    indexed_levels = checkpoint(
        add_row_numbers(levels, "place", order=keys, within=["grain"])
    )
    encoded = sessions
    for code_col, columns in encodings.items():
        lookup = indexed_levels.filter(f"grain = {code_col!r}").selectExpr(
            *columns, f"place - 1 AS {code_col}"
        )
        encoded = lookup_join(
            encoded,
            lookup,
            columns,
            "inner",
            key_counts=sessions.groupBy(*columns).count(),
        )
    return encoded


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill null, NaN and infinite values with their column's exact median, and count them in ``missing_values``."""
    df = df.withColumns(
        {column: finite_or_null(f"double({column})") for column in columns}
    )
    unpivoted = unpivot_columns(df, columns, "name", "value")
    medians = dict(
        exact_quantiles(unpivoted, ["name"], "value", {"median": 0.5})
        .select("name", "median")
        .collect()
    )
    missing_count = F.expr(" + ".join(f"int({column} IS NULL)" for column in columns))
    imputed = {
        column: F.coalesce(column, F.lit(median)) for column, median in medians.items()
    }
    return df.withColumns(imputed | {"missing_values": missing_count})
