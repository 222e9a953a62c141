"""The attendance model with an effect for every class.

The number of classes, like that of cells, grows with the chain, so their effects are kept in a DataFrame
and each iteration is a join and two aggregations. Plain iterative proportional fitting converges slowly
when a class dominates its cells. Instead, every term takes a Newton step that accounts for what its cell
rates absorb, and gains momentum while its direction is unchanged. This needs about a fifth of the iterations.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.errors import ConvergenceError
from turnout.model.design import BASE_MODEL, CELL
from turnout.model.totals import filter_complete_cases
from turnout.scale.joins import fits_broadcast, salted_join
from turnout.scale.workspace import checkpoint, materialize_as_parquet

log = logging.getLogger(__name__)

MAX_PASSES = 400

# All terms are updated simultaneously, so the combined step can be up to three times too large. This step
# size and minimum momentum still damp that overshoot.
STEP_SIZE = 0.8
LEAST_MOMENTUM, MOST_MOMENTUM = 0.25, 0.99

# A checkpoint retains Spark's size estimate, which is squared every iteration; writing to Parquet resets it.
PASSES_PER_TABLE = 6

# Null names map to a single class that cannot collide with any real name.
CLASS_LEVEL = "coalesce(concat('=', class_name), '')"

Join = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class ClassFit:
    """Fit result: ``expected`` attendance per cell, month and class, and the largest relative error in a term's total."""

    expected: DataFrame
    largest_gap: float
    passes: int

    def score(self, sessions: DataFrame) -> DataFrame:
        """Add an ``expected`` attendance column to the sessions."""
        with_level_df = sessions.selectExpr("*", f"{CLASS_LEVEL} AS level")
        return salted_join(
            with_level_df, self.expected, [*BASE_MODEL.keys, "level"], "inner"
        ).drop("level")


def fit_class_effects(sessions: DataFrame, tolerance: float = 1e-3) -> ClassFit:
    """Iterate until the expected total of every class and month is within ``tolerance`` of the observed total."""
    pairs_df = checkpoint(_cell_class_pairs(sessions))
    terms_df = checkpoint(_initialise_terms(pairs_df))
    join_classes = _plan_lookup_join(pairs_df, terms_df, ["level"], spread_by=CELL)
    join_cells = _plan_lookup_join(
        pairs_df, pairs_df.groupBy(*CELL).sum("observed"), CELL, spread_by=["level"]
    )

    _, month_effects = _measure_convergence(terms_df)
    for iteration in range(1, MAX_PASSES + 1):
        with_rates_df = _attach_cell_rates(
            pairs_df, terms_df, month_effects, join_classes, join_cells
        )
        updated_df = _update_terms(terms_df, with_rates_df)
        terms_df = (
            checkpoint(updated_df)
            if iteration % PASSES_PER_TABLE
            else materialize_as_parquet(updated_df, "terms")
        )
        max_error, month_effects = _measure_convergence(terms_df)
        if max_error <= tolerance:
            log.info(
                "class effects fitted in %d passes; the largest remaining gap is %.4f%%",
                iteration,
                100 * max_error,
            )
            monthly_df = with_rates_df.selectExpr(
                *CELL, "level", "rate * effect AS base", "seasons", "inline(months)"
            )
            expected_df = monthly_df.selectExpr(
                *BASE_MODEL.keys, "level", "base * seasons[model_month] AS expected"
            )
            return ClassFit(expected_df, max_error, iteration)
    raise ConvergenceError(
        f"class effects still leave a gap of {max_error:.2%} after {MAX_PASSES} passes"
    )


def _plan_lookup_join(
    pairs_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
) -> Join:
    """Choose a broadcast or salted join once, since table sizes and key skew do not change between iterations."""
    if fits_broadcast(lookup_df):
        return lambda left_df, right_df: left_df.join(
            F.broadcast(right_df), list(join_keys)
        )
    key_counts_df = checkpoint(pairs_df.groupBy(*join_keys).count())
    return lambda left_df, right_df: salted_join(
        left_df, right_df, join_keys, "inner", spread_by, key_counts_df
    )


def _cell_class_pairs(sessions: DataFrame) -> DataFrame:
    return (
        filter_complete_cases(sessions, BASE_MODEL)
        .groupBy(*BASE_MODEL.keys, F.expr(f"{CLASS_LEVEL} AS level"))
        .agg(F.expr("count(*) AS sessions"), F.expr("sum(head_count) AS attendance"))
        .groupBy(*CELL, "level")
        .agg(
            F.expr("sum(attendance) AS observed"),
            F.expr(
                "sort_array(collect_list(struct(model_month, sessions, attendance))) AS months"
            ),
        )
    )


def _initialise_terms(pairs_df: DataFrame) -> DataFrame:
    """Initialise every class and month effect to 1, or fix it at 0 if the term has no attendance."""
    entries_expr = """concat(array(struct('class', level, observed)),
        transform(months, m -> struct('month', m.model_month AS level, m.attendance AS observed)))"""
    return (
        pairs_df.selectExpr(f"inline({entries_expr}) AS (factor, level, observed)")
        .groupBy("factor", "level")
        .agg(F.expr("sum(observed) AS observed"))
        .selectExpr(
            "*",
            "double(observed > 0) AS effect",
            "0D AS velocity",
            "0 AS streak",
            "0D AS gap",
        )
    )


def _measure_convergence(terms_df: DataFrame) -> tuple[float, Column]:
    """Return the largest relative error before the last update, and the updated month effects as a map column."""
    months_expr = "collect_list(struct(level, effect)) FILTER (WHERE factor = 'month')"
    max_error, effects = terms_df.selectExpr(
        "coalesce(max(gap), 0)", months_expr
    ).collect()[0]
    return max_error, F.create_map(
        *(F.lit(item) for pair in effects for item in pair)
    ).cast("map<string, double>")


def _attach_cell_rates(
    pairs_df: DataFrame,
    terms_df: DataFrame,
    month_effects: Column,
    join_classes: Join,
    join_cells: Join,
) -> DataFrame:
    """Join each cell-class pair to its class effect and to the cell rate implied by the current effects."""
    weighted_sessions_expr = (
        "aggregate(months, 0D, (sum, m) -> sum + m.sessions * seasons[m.model_month])"
    )
    exposure_df = (
        join_classes(
            pairs_df, terms_df.filter("factor = 'class'").selectExpr("level", "effect")
        )
        .withColumn("seasons", month_effects)
        .selectExpr("*", f"effect * {weighted_sessions_expr} AS exposure")
    )
    cell_rates_df = exposure_df.groupBy(*CELL).agg(
        F.expr("sum(observed) AS cell_total"),
        F.expr("coalesce(try_divide(sum(observed), sum(exposure)), 0) AS rate"),
    )
    return join_cells(exposure_df, cell_rates_df)


def _update_terms(terms_df: DataFrame, with_rates_df: DataFrame) -> DataFrame:
    """Step every term towards its observed total, changing its effect by at most a factor of e."""
    entries_expr = """concat(
        array(struct('class', level, fitted, fitted * (1 - coalesce(try_divide(fitted, cell_total), 0)) AS curvature)),
        transform(months, m -> struct('month', m.model_month AS level,
            rate * effect * m.sessions * seasons[m.model_month] AS fitted, double(NULL) AS curvature)))"""
    state_cols = ("observed", "effect", "velocity", "streak")
    agg_exprs = [f"sum({name}) AS {name}" for name in ("fitted", "curvature")] + [
        f"max({name}) AS {name}" for name in state_cols
    ]
    newton_step_expr = "ln(observed / fitted) * fitted / greatest(coalesce(curvature, fitted), 1e-4 * fitted)"
    momentum_expr = f"least(greatest((streak - 2) / (streak + 1), {LEAST_MOMENTUM}), {MOST_MOMENTUM})"
    return (
        with_rates_df.selectExpr("*", "rate * exposure AS fitted")
        .selectExpr(f"inline({entries_expr}) AS (factor, level, fitted, curvature)")
        .unionByName(terms_df, allowMissingColumns=True)
        .groupBy("factor", "level")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "*",
            f"IF(observed > 0, least(greatest({newton_step_expr}, -1), 1), 0) AS pull",
        )
        .withColumn("streak", F.expr("IF(pull * velocity > 0, streak + 1, 0)"))
        .withColumn(
            "velocity",
            F.expr(
                f"least(greatest({STEP_SIZE} * pull + {momentum_expr} * velocity, -1), 1)"
            ),
        )
        .selectExpr(
            "factor",
            "level",
            "observed",
            "effect * exp(velocity) AS effect",
            "velocity",
            "streak",
            "IF(observed > 0, abs(fitted / observed - 1), 0) AS gap",
        )
    )
