"""Comparisons of observed and expected attendance that are not part of the weekly report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.numbers import lift
from turnout.model.fit import PoissonFit, attach_expected
from turnout.operators.large_groups import estimate_residual_quantiles
from turnout.operators.summaries import summarise_residuals


def class_slot_performance(sessions: DataFrame, fit: PoissonFit) -> DataFrame:
    """Compute chain-wide attendance, lift over expected attendance and median residual per class and time slot."""
    keys = ["class_name", "slot"]
    summary = summarise_residuals(sessions, fit, {"class_slot": keys}).selectExpr(
        *keys,
        "num_classes AS sessions",
        "total_attendance AS observed_total",
        "expected_total",
        "mar AS median_residual",
    )
    branch_counts = sessions.groupBy(*keys).agg(
        F.expr("count(DISTINCT branch_id) AS branches")
    )
    return (
        summary.join(branch_counts.hint("merge"), keys)
        .withColumn("lift", lift("observed_total", "expected_total"))
        .selectExpr(
            *keys,
            "sessions",
            "branches",
            "observed_total",
            "expected_total",
            "lift",
            "median_residual",
        )
    )


def instructor_lift(scored: DataFrame, instructor: str = "instructor") -> DataFrame:
    """Sum observed and expected attendance of scored sessions per branch and instructor, and compute their ratio."""
    return (
        scored.filter(f"{instructor} IS NOT NULL AND expected IS NOT NULL")
        .groupBy("branch_id", instructor)
        .agg(
            F.expr("count(*) AS sessions"),
            F.expr("sum(head_count) AS observed_total"),
            F.expr("sum(expected) AS expected_total"),
        )
        .withColumn("lift", lift("observed_total", "expected_total"))
    )


def report_overall_approx(sessions: DataFrame, fit: PoissonFit) -> DataFrame:
    """Compute exact weekly volumes, and estimate residual quantiles in one pass without materialising the residuals."""
    volumes = sessions.groupBy("week_key").agg(
        F.expr("count(*) AS num_classes"), F.expr("sum(head_count) AS total_attendance")
    )
    scored = attach_expected(sessions, fit, packed=True).select(
        "week_key", "head_count", "expected"
    )
    quantiles = estimate_residual_quantiles(
        scored, "week_key", {"residual_p10": 0.1, "mar": 0.5, "residual_p90": 0.9}
    )
    return volumes.join(quantiles, "week_key")
