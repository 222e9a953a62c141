"""Goodness-of-fit diagnostics for the attendance model and outlier detection for head counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.model.design import CELL
from turnout.model.fit import fit_poisson, select_replicate
from turnout.scale.joins import lookup_join, salted_join
from turnout.scale.workspace import checkpoint, materialize_as_parquet

HAS_EXPECTED_ATTENDANCE = "expected >= 1e-6"


def branch_dispersion(scored: DataFrame) -> DataFrame:
    """Measure each branch's head count overdispersion relative to a Poisson model.

    ``dispersion`` is Pearson's chi-square divided by the degrees of freedom (sessions minus cells). Standard errors
    assume 1 and should be scaled by its square root. Sessions with near-zero expected attendance are skipped.
    """
    return (
        scored.filter(HAS_EXPECTED_ATTENDANCE)
        .groupBy("branch_id", *CELL)
        .agg(
            F.expr("count(*) AS sessions"),
            F.expr("sum(residual * residual / expected) AS chi2"),
        )
        .groupBy("branch_id")
        .agg(
            F.expr("sum(sessions) AS sessions"),
            F.expr("count(*) AS cells"),
            F.expr("sum(chi2) AS pearson_chi2"),
        )
        .selectExpr("*", "try_divide(pearson_chi2, sessions - cells) AS dispersion")
    )


def suspect_head_counts(
    scored: DataFrame,
    max_ratio: float = 4.0,
    max_excess: float = 20.0,
    min_peers: int = 3,
) -> DataFrame:
    """Find likely typos: head counts above both ``max_ratio * usual`` and ``usual + max_excess``.

    An outlier inflates its own cell's rate, which can mask it. ``usual`` is therefore a leave-one-out estimate
    from the cell's other sessions, of which there must be at least ``min_peers``.
    """
    detail_cols = [
        "session_id",
        "branch_id",
        "week_key",
        "class_name",
        "instructor",
        "head_count",
    ]
    scored = checkpoint(scored.select(*detail_cols, *CELL, "expected"))
    cells = scored.groupBy(*CELL).agg(
        F.expr("count(*) - 1 AS peers"), F.expr("sum(head_count) AS attendance")
    )
    baseline = "expected * try_divide(attendance - head_count, attendance - expected)"
    return (
        salted_join(scored, cells.filter(f"peers >= {min_peers}"), CELL, "inner")
        .selectExpr(*detail_cols, f"{baseline} AS usual", "peers")
        .filter(
            f"head_count > {max_ratio!r}D * usual AND head_count > usual + {max_excess!r}D"
        )
    )


def score_without_typos(
    sessions: DataFrame,
    max_ratio: float = 4.0,
    max_excess: float = 20.0,
    min_peers: int = 3,
) -> DataFrame:
    """Drop likely typos from materialized sessions, fit the rest, and add ``expected`` and ``residual``.

    The report's medians are robust to outliers, but sums and variances are not. The thresholds match
    ``suspect_head_counts``, but the baseline is the cell's leave-one-out mean: in a fitted model, one extreme count
    would distort the month effects and cause false positives in other cells.
    """
    cells = sessions.groupBy(*CELL).agg(
        F.expr("count(*) - 1 AS _peers"), F.expr("sum(head_count) AS _attendance")
    )
    peer_total = "(_attendance - head_count)"
    is_plausible = f"head_count * _peers <= greatest({max_ratio!r}D * {peer_total}, {peer_total} + {max_excess!r}D * _peers)"
    joined = lookup_join(sessions, checkpoint(cells), CELL, "inner")
    valid = materialize_as_parquet(
        joined.filter(f"_peers < {min_peers} OR {is_plausible}").select(
            *sessions.columns
        ),
        "sound",
    )
    return select_replicate(valid, fit_poisson(valid))
