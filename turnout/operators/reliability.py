"""Rating diagnostics: split-half reliability and instructor comparability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.model.design import CELL, ModelSpec
from turnout.model.fit import fit_poisson
from turnout.operators.reports import REPORT_GRAINS
from turnout.operators.summaries import summarise_residuals
from turnout.scale.components import connected_components
from turnout.scale.joins import fits_broadcast, lookup_join
from turnout.scale.stacking import grain_keys
from turnout.scale.workspace import checkpoint

# Unit grains are the report grains without their period columns, so each unit spans all weeks.
PERIODS = ("report_month", "week_key")
UNIT_GRAINS = {
    grain: tuple(key for key in keys if key not in PERIODS)
    for grain, keys in REPORT_GRAINS.items()
}
INSTRUCTOR = ("branch_id", "instructor")


def split_half_ratings(sessions: DataFrame) -> DataFrame:
    """Compute the median residual in ``even`` and ``odd`` weeks for each unit with sessions in both.

    Each half gets its own model, and both are fitted in the same passes. ``sessions`` should be materialised.
    """
    halves = sessions.selectExpr("*", "int(right(week_key, 1)) % 2 AS half")
    grains = {grain: (*keys, "half") for grain, keys in UNIT_GRAINS.items()}
    ratings = summarise_residuals(
        halves, fit_poisson(halves, ModelSpec(by="half")), grains
    )
    by_unit = ratings.groupBy(
        F.col("grain").alias("report_type"), *grain_keys(UNIT_GRAINS)
    )
    pivoted = by_unit.agg(
        F.expr("max(IF(half = 0, mar, NULL)) AS even"),
        F.expr("max(IF(half = 1, mar, NULL)) AS odd"),
    )
    return pivoted.dropna(subset=["even", "odd"])


def rating_reliability(
    ratings: DataFrame, min_units: int = 3, min_range: float = 0.001
) -> DataFrame:
    """Measure agreement between the ``split_half_ratings`` per report type and branch.

    Rows with a null branch roll up all branches. ``correlation`` is null if there are fewer than ``min_units``
    units, or if the range of either half's ratings is below ``min_range``.
    """
    is_measurable = f"count(*) >= {min_units} AND least(max(even) - min(even), max(odd) - min(odd)) >= {min_range!r}D"
    pearson_sql = "try_divide(covar_pop(even, odd), stddev_pop(even) * stddev_pop(odd))"
    return ratings.groupingSets(
        [["report_type", "branch_id"], ["report_type"]], "report_type", "branch_id"
    ).agg(
        F.expr("count(*) AS units"),
        F.expr(
            f"IF({is_measurable}, greatest(-1D, least(1D, {pearson_sql})), NULL) AS correlation"
        ),
        F.expr("avg(abs(even - odd)) AS mean_abs_gap"),
    )


def instructor_comparison_groups(sessions: DataFrame) -> DataFrame:
    """Compute the share of cell sessions taught and the comparison group for each branch and instructor.

    A cell's rate is fitted to its own sessions, so a cell's only instructor always matches expected attendance there.
    ``own_share`` is the instructor's share of the cell, averaged over their sessions, and ``solo_sessions`` counts
    the sessions where that share is 1. Instructors who share a cell are connected. ``comparison_group`` labels each
    connected component with its minimum ``instructor``, and ratings are comparable only within a component.
    Sessions with a null instructor count towards cell size but add no edges.
    """
    session_counts = checkpoint(sessions.groupBy(*INSTRUCTOR, *CELL).count())
    non_null_counts = session_counts.filter("instructor IS NOT NULL")
    nodes = checkpoint(
        non_null_counts.select(*INSTRUCTOR)
        .distinct()
        .withColumn("node", F.monotonically_increasing_id())
    )
    can_broadcast = fits_broadcast(session_counts)
    with_nodes = lookup_join(
        session_counts, nodes, INSTRUCTOR, "left", CELL, small=can_broadcast
    )
    cells = with_nodes.groupBy(*CELL).agg(
        F.expr("sum(count) AS cell_size"), F.expr("min(node) AS hub")
    )
    edges = checkpoint(
        lookup_join(
            with_nodes.filter("node IS NOT NULL"),
            cells,
            CELL,
            "inner",
            ["node"],
            small=can_broadcast,
        )
    )

    instructor_stats = edges.groupBy("node", *INSTRUCTOR).agg(
        F.expr("sum(count) AS sessions"),
        F.expr("sum(count / cell_size * count) / sum(count) AS own_share"),
        F.expr("sum(IF(count = cell_size, count, 0)) AS solo_sessions"),
    )
    with_components = checkpoint(
        instructor_stats.join(connected_components(edges.select("node", "hub")), "node")
    )
    groups = with_components.groupBy("root").agg(
        F.expr("min(instructor) AS comparison_group"), F.expr("count(*) AS group_size")
    )
    return lookup_join(
        with_components, groups, ["root"], "inner", ["node"], small=can_broadcast
    ).drop("root", "node")
