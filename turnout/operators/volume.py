"""Session count and attendance aggregates that do not depend on the model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.dates import week_key
from turnout.functions.numbers import is_finite
from turnout.operators.cleaning import LIVE, filter_live_sessions
from turnout.scale.joins import split_by_bloom_filter
from turnout.scale.quantiles import exact_quantiles, has_low_cardinality
from turnout.scale.ranking import get_latest_versions
from turnout.scale.stacking import grain_keys, stack_grains
from turnout.schemas import SESSION_DOCUMENT, UPDATE_VERSION
from turnout.settings import WeekMode

BRANCH_WEEK_KEYS = ("branch_id", "week_key")
VOLUME_GRAINS = {
    "chain": ("week_key",),
    "branch": ("week_key", "branch_id"),
    "instructor": ("week_key", "branch_id", "instructor"),
    "class": ("week_key", "branch_id", "class_name"),
}

# HyperLogLog sketches with 2^14 buckets: distinct counts are exact for small sets, within about 1% for large ones.
SKETCH_BITS = 14


def add_counted_week(sessions: DataFrame) -> DataFrame:
    """Add ``week_key``, which is null unless the session is live and has a finite head count, start time and branch."""
    is_eligible = F.expr(f"{LIVE} AND branch_id IS NOT NULL") & is_finite("head_count")
    return sessions.withColumn(
        "week_key", F.when(is_eligible, week_key("start_time_local"))
    )


def weekly_volume(schedule: DataFrame) -> DataFrame:
    """Compute weekly class counts and total and median attendance at the chain, branch, instructor and class grains."""
    eligible = add_counted_week(schedule).filter("week_key IS NOT NULL")
    stacked = stack_grains(eligible, VOLUME_GRAINS, carry=["head_count"])
    keys = ["grain", *grain_keys(VOLUME_GRAINS)]
    low_cardinality = has_low_cardinality(schedule, "head_count")
    medians = exact_quantiles(
        stacked,
        keys,
        "head_count",
        {"median_attendance": 0.5},
        few_values=low_cardinality,
    )
    return medians.selectExpr(
        *keys, "size AS num_classes", "total AS total_attendance", "median_attendance"
    )


def late_update_impact(
    schedule: DataFrame, updates: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Return class count and attendance before and after the updates, for each branch and week where either changes."""
    latest = get_latest_versions(updates, ["session_id"], UPDATE_VERSION.names)
    updated_ids = updates.selectExpr("session_id", "true AS updated").distinct()
    existing = (
        add_counted_week(schedule)
        .join(updated_ids, "session_id", "left")
        .selectExpr(
            *BRANCH_WEEK_KEYS,
            "head_count",
            "true AS was_there",
            "updated IS NULL AS is_there",
        )
    )
    incoming = add_counted_week(latest).selectExpr(
        *BRANCH_WEEK_KEYS, "head_count", "false AS was_there", "true AS is_there"
    )
    return (
        existing.unionByName(incoming)
        .filter("week_key IS NOT NULL")
        .groupBy(*BRANCH_WEEK_KEYS)
        .agg(
            F.expr("count_if(was_there) AS classes_before"),
            F.expr("count_if(is_there) AS classes_after"),
            F.expr("sum(IF(was_there, head_count, 0)) AS attendance_before"),
            F.expr("sum(IF(is_there, head_count, 0)) AS attendance_after"),
        )
        .filter(
            f"classes_before != classes_after OR abs(attendance_before - attendance_after) > {tolerance!r}D"
        )
    )


def find_changed_weeks(
    schedule: DataFrame, updates: DataFrame, week_mode: WeekMode = WeekMode.CALENDAR
) -> list[str]:
    """Return the old and new week keys of sessions changed by their latest update.

    The collected list is bounded by the number of calendar weeks. A Bloom filter drops sessions that definitely
    have no update before the join, which avoids shuffling the entire wide schedule.
    """
    columns = SESSION_DOCUMENT.names
    latest = get_latest_versions(
        updates, ["session_id"], UPDATE_VERSION.names
    ).selectExpr(*columns)
    candidates, _ = split_by_bloom_filter(schedule, updates, ["session_id"])
    replaced = candidates.join(
        updates.select("session_id").distinct(), "session_id", "left_semi"
    ).selectExpr(*columns)
    changed = latest.union(replaced).groupBy(*columns).count().filter("count = 1")
    return changed.select(
        F.sort_array(F.collect_set(week_key("start_time_local", week_mode)))
    ).collect()[0][0]


def instructors_per_class_approx(schedule: DataFrame) -> DataFrame:
    """Count live sessions per class, with approximate distinct counts of instructors and branches.

    Values are hashed first because the HLL sketch ignores empty strings, which are valid names here.
    """

    def approx_distinct_sql(column: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_BITS}))"

    return (
        filter_live_sessions(schedule)
        .filter("class_name IS NOT NULL")
        .groupBy("class_name")
        .agg(
            F.expr("count(*) AS sessions"),
            F.expr(f"{approx_distinct_sql('instructor')} AS instructors"),
            F.expr(f"{approx_distinct_sql('branch_id')} AS branches"),
        )
    )
