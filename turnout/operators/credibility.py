"""Credibility-weighted ratings that account for small sample sizes.

Units with only a session or two dominate both ends of a ranking by raw lift. The Buhlmann-Straub (1970)
credibility model estimates the within-unit and between-unit variance, and shrinks each lift towards the
chain-wide mean in proportion to its estimated share of noise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.diagnostics import HAS_EXPECTED_ATTENDANCE
from turnout.operators.reliability import UNIT_GRAINS
from turnout.scale.stacking import Grains, grain_keys, stack_grains
from turnout.scale.workspace import checkpoint


def credible_ratings(scored: DataFrame, grains: Grains = UNIT_GRAINS) -> DataFrame:
    """Compute ratings per ``report_type`` and unit from ``scored`` sessions with ``head_count`` and ``expected``.

    ``lift`` is observed over expected attendance. ``credibility``, from 0 to 1, weights it against the overall lift
    for its type, giving ``credible_lift`` and its ``standard_error``. If noise explains all differences between units,
    or cannot be estimated, every unit gets the chain-wide lift and a null standard error. Sessions with near-zero
    expected attendance are skipped, and a null key excludes a session only from the types that use that key.
    """
    keys = grain_keys(grains)
    units = checkpoint(
        stack_grains(
            scored.filter(HAS_EXPECTED_ATTENDANCE), grains, ["head_count", "expected"]
        )
        .groupBy(F.col("grain").alias("report_type"), *keys)
        .agg(
            F.expr("count(*) AS sessions"),
            F.expr("sum(head_count) AS observed_total"),
            F.expr("sum(expected) AS expected_total"),
            F.expr("sum(head_count) / sum(expected) AS lift"),
            F.expr(f"{_weighted_sum_of_squares('head_count', 'expected')} AS scatter"),
        )
    )
    credibility = "coalesce(signal / (signal + noise / expected_total), 0D)"
    return units.join(
        F.broadcast(_variance_components(units)), "report_type"
    ).selectExpr(
        "report_type",
        *keys,
        "sessions",
        "observed_total",
        "expected_total",
        "lift",
        f"{credibility} AS credibility",
        f"chain_lift + {credibility} * (lift - chain_lift) AS credible_lift",
        f"sqrt(signal * (1 - {credibility})) AS standard_error",
    )


def _variance_components(units: DataFrame) -> DataFrame:
    """Estimate each type's lift variance within units (``noise``, per expected attendee) and between (``signal``)."""
    within_var = "try_divide(sum(scatter), sum(sessions - 1))"
    excess_ss = f"{_weighted_sum_of_squares('observed_total', 'expected_total')} - (count(*) - 1) * {within_var}"
    exposure = "sum(expected_total) - sum(expected_total * expected_total) / sum(expected_total)"
    return units.groupBy("report_type").agg(
        F.expr("sum(observed_total) / sum(expected_total) AS chain_lift"),
        F.expr(f"{within_var} AS noise"),
        F.expr(
            f"IF(count(*) > 1 AND {excess_ss} > 1e-6, try_divide({excess_ss}, {exposure}), NULL) AS signal"
        ),
    )


def _weighted_sum_of_squares(observed: str, expected: str) -> str:
    """Build SQL for the sum of squared deviations of lifts from their mean, weighted by expected attendance."""
    residual = f"({observed} - {expected})"
    return f"greatest(0D, sum({residual} * {residual} / {expected}) - sum({residual}) * sum({residual}) / sum({expected}))"
