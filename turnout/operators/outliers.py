"""Vote-based outlier detection: exclude rare classes with extreme attendance, such as one-off events, from the model."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.scale.joins import (
    fits_broadcast,
    is_within_broadcast_limit,
    lookup_join,
    row_size_sql,
)
from turnout.scale.quantiles import low_cardinality_expr, exact_quantiles
from turnout.scale.ranking import running_total
from turnout.scale.stacking import unpivot_columns
from turnout.scale.workspace import checkpoint
from turnout.settings import VoteRule

PEER_GROUP = ("dimension", "peer_value")
CHAIN_DIMENSION = "whole_chain"
SKETCH_ACCURACY = 1_000


def class_frequency_share(
    sessions: DataFrame, weight: str = "1", total: int | None = None
) -> DataFrame:
    """Count sessions per lower-cased class name and compute their share of ``all_sessions``, which includes null names.

    ``weight`` is a SQL expression for the number of sessions per row. ``total`` is its sum, if already known.
    """
    total = (
        sessions.selectExpr(f"coalesce(sum({weight}), 0)").first()[0]
        if total is None
        else total
    )
    return (
        sessions.filter("class_name IS NOT NULL")
        .groupBy(F.expr("lower(class_name) AS name_lower"))
        .agg(F.expr(f"sum({weight}) AS sessions"))
        .selectExpr(
            "*", f"try_divide(sessions, {total}L) AS share", f"{total}L AS all_sessions"
        )
    )


def cumulative_share_tail(
    shares: DataFrame, cutoff: float, single_partition: bool = False
) -> DataFrame:
    """Rank class names by descending frequency and flag those whose cumulative share exceeds ``cutoff``.

    Dividing the cumulative count once avoids accumulating rounding error. ``single_partition`` ranks the names
    in one task, so set it only when the input is known to be small.
    """
    order_by = [F.desc("sessions"), "name_lower"]
    if single_partition:
        cumulative = shares.withColumn(
            "running_total", F.sum("sessions").over(Window.orderBy(*order_by))
        )
    else:
        cumulative = running_total(shares, "sessions", order_by)
    return cumulative.selectExpr(
        "name_lower",
        "sessions",
        "share",
        "try_divide(running_total, all_sessions) AS running_share",
    ).selectExpr("*", f"running_share > {cutoff!r}D AS in_tail")


def select_tail_sessions(
    sessions: DataFrame, ranked_names: DataFrame, can_broadcast: bool = False
) -> DataFrame:
    """Return the rows whose class name is in the tail (case-insensitive), with that name's ``running_share``."""
    tail_names = ranked_names.filter("in_tail").select("name_lower", "running_share")
    keyed_sessions = sessions.selectExpr("*", "lower(class_name) AS name_lower")
    return lookup_join(
        keyed_sessions,
        tail_names,
        ["name_lower"],
        "inner",
        sessions.columns,
        small=can_broadcast,
    ).drop("name_lower")


def _stack_peer_groups(
    sessions: DataFrame, dimensions: Sequence[str], *extra_cols: str
) -> DataFrame:
    return unpivot_columns(
        sessions, dimensions, *PEER_GROUP, carry=["head_count", *extra_cols]
    )


def peer_quantile_band(sessions: DataFrame, rule: VoteRule) -> DataFrame:
    """Compute the attendance quantiles ``band_low`` and ``band_high`` for each value of each voting dimension."""
    return _compute_quantile_bands(
        _stack_peer_groups(sessions, rule.dimensions).selectExpr("*", "1 AS count"),
        rule,
    )


def _compute_quantile_bands(
    counts: DataFrame, rule: VoteRule, low_cardinality: bool | None = None
) -> DataFrame:
    quantiles = {"band_low": rule.lower, "band_high": rule.upper}
    bands = exact_quantiles(
        counts, PEER_GROUP, "head_count", quantiles, "count", low_cardinality
    )
    return bands.selectExpr(*PEER_GROUP, "size AS sessions", *quantiles)


def peer_quantile_band_approx(sessions: DataFrame, rule: VoteRule) -> DataFrame:
    """Estimate bands and medians in one pass from fixed-size sketches, with a rank error of 1 / ``SKETCH_ACCURACY``."""
    band_sql = f"percentile_approx(head_count, array({rule.lower!r}D, 0.5D, {rule.upper!r}D), {SKETCH_ACCURACY})"
    return (
        _stack_peer_groups(sessions, rule.dimensions)
        .groupBy(*PEER_GROUP)
        .agg(F.expr("count(*) AS sessions"), F.expr(f"{band_sql} AS band"))
        .selectExpr(
            *PEER_GROUP,
            "sessions",
            "band[0] AS band_low",
            "band[1] AS band_median",
            "band[2] AS band_high",
        )
    )


def tail_class_medians(
    tail_counts: DataFrame, low_cardinality: bool | None = None
) -> DataFrame:
    """Compute the median head count per exact tail class name and peer group from pre-aggregated session counts."""
    keys = [*PEER_GROUP, "class_name", "running_share"]
    medians = exact_quantiles(
        tail_counts,
        keys,
        "head_count",
        {"median_head_count": 0.5},
        "count",
        low_cardinality,
    )
    return medians.selectExpr(*keys, "size AS sessions", "median_head_count")


def attach_peer_band(
    medians: DataFrame, bands: DataFrame, can_broadcast: bool = False
) -> DataFrame:
    """Left-join each median to its peer group's quantile band."""
    medians = medians if can_broadcast else checkpoint(medians)
    return lookup_join(
        medians,
        bands.drop("sessions"),
        PEER_GROUP,
        "left",
        ["class_name"],
        small=can_broadcast,
    )


def flag_band_outliers(medians: DataFrame) -> DataFrame:
    """Add ``nominated``, which is true when the median is at or beyond either bound of the band.

    Values are rounded to nine decimals to ignore floating-point error from interpolation.
    """
    median_sql = "round(median_head_count, 9)"
    return medians.selectExpr(
        "*",
        f"{median_sql} <= round(band_low, 9) OR {median_sql} >= round(band_high, 9) AS nominated",
    )


def _build_vote_rows(sessions: DataFrame, rule: VoteRule) -> DataFrame:
    """Build the nomination rows, plus one ``CHAIN_DIMENSION`` row per exact tail class name covering all its sessions.

    Sessions are scanned once and counted by peer group, class name and head count. All later results derive from
    that aggregate, so its size bounds theirs.
    """
    stacked = _stack_peer_groups(
        sessions.withColumn(CHAIN_DIMENSION, F.lit("")),
        [*rule.dimensions, CHAIN_DIMENSION],
        "class_name",
    )
    counts = checkpoint(
        stacked.groupBy(*PEER_GROUP, "class_name", "head_count").count()
    )
    is_chain_level = F.col("dimension") == CHAIN_DIMENSION
    total_sessions, size_bytes, low_cardinality = counts.select(
        F.sum(F.when(is_chain_level, F.col("count"))),
        F.expr(f"sum({row_size_sql(counts)})"),
        low_cardinality_expr("head_count"),
    ).first()
    can_broadcast_counts = can_broadcast_names = is_within_broadcast_limit(size_bytes)
    shares = class_frequency_share(
        counts.filter(is_chain_level), "count", total_sessions or 0
    )
    if not can_broadcast_counts:
        # There are far fewer names than count rows, and broadcasting the names avoids shuffling the counts.
        shares = checkpoint(shares)
        can_broadcast_names = fits_broadcast(shares)
    ranked_names = cumulative_share_tail(shares, rule.cutoff, can_broadcast_names)
    medians = tail_class_medians(
        select_tail_sessions(counts, ranked_names, can_broadcast_names), low_cardinality
    )
    return flag_band_outliers(
        attach_peer_band(
            medians,
            _compute_quantile_bands(
                counts.filter(~is_chain_level), rule, low_cardinality
            ),
            can_broadcast_counts,
        )
    )


def nominate_tail_classes(sessions: DataFrame, rule: VoteRule) -> DataFrame:
    """Compare every rare class with its peer groups in all dimensions at once. Peer groups include the rare classes."""
    return (
        _build_vote_rows(sessions, rule)
        .filter(F.col("dimension") != CHAIN_DIMENSION)
        .drop("running_share")
    )


def vote_removal(sessions: DataFrame, rule: VoteRule) -> DataFrame:
    """Return ``sessions``, ``running_share``, ``votes`` and a ``removed`` flag for each exact tail class name."""
    votes_sql = " + ".join(
        f"max(IF(nominated AND dimension = {dimension!r}, 1, 0))"
        for dimension in rule.dimensions
    )
    return (
        _build_vote_rows(sessions, rule)
        .groupBy("class_name")
        .agg(
            F.expr(
                f"sum(IF(dimension = {CHAIN_DIMENSION!r}, sessions, 0)) AS sessions"
            ),
            F.expr("max(running_share) AS running_share"),
            F.expr(f"{votes_sql} AS votes"),
        )
        .selectExpr("*", f"votes >= {rule.min_votes} AS removed")
    )


def drop_removed_classes(sessions: DataFrame, removed_classes: DataFrame) -> DataFrame:
    """Drop sessions whose class name exactly matches one in ``removed_classes``, across all branches."""
    filtered = lookup_join(
        sessions, removed_classes.select("class_name"), ["class_name"], "left_anti"
    )
    return filtered.selectExpr(*sessions.columns)


def tail_cutoff_sweep(
    sessions: DataFrame,
    rule: VoteRule,
    cutoff_percents: Sequence[int] = (90, 95, 99),
    vote_thresholds: Sequence[int] = (2, 3, 4),
) -> DataFrame:
    """Count the classes and sessions that each combination of cutoff and vote threshold would remove.

    A class's votes do not depend on the cutoff, so they are computed once, at the lowest cutoff, and reused.
    """

    def build_outcome_sql(percent: int, min_votes: int) -> str:
        in_tail = f"running_share > {percent / 100!r}D"
        is_removed = f"{in_tail} AND votes >= {min_votes}"
        return f"""named_struct('cutoff_percent', {percent}, 'min_votes', {min_votes},
            'tail_classes', count_if({in_tail}), 'removed_classes', count_if({is_removed}),
            'removed_sessions', coalesce(sum(IF({is_removed}, sessions, 0)), 0))"""

    votes = vote_removal(sessions, replace(rule, cutoff=min(cutoff_percents) / 100))
    outcomes_sql = ", ".join(
        build_outcome_sql(percent, min_votes)
        for percent in cutoff_percents
        for min_votes in vote_thresholds
    )
    return votes.selectExpr(f"array({outcomes_sql}) AS outcomes").selectExpr(
        "inline(outcomes)"
    )
