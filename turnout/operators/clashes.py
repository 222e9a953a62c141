"""Detect overlapping sessions that share a room or an instructor.

A head count is unreliable if the room or the instructor was double-booked.

A sweep-line algorithm avoids a self-join, which would produce billions of pairs for a busy online room. At each start
or end event on a resource's timeline, running totals track the number of sessions started and ended, the cumulative
time with at least two active sessions, and the number of overlap groups so far. A session's metrics are the
differences between the totals at its end and at its start.

Most timelines are shuffled once and processed in a single task. Skewed timelines use distributed running totals.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.scale.joins import fits_broadcast, lookup_join
from turnout.scale.ranking import running_totals
from turnout.scale.stacking import unpivot_columns
from turnout.scale.workspace import checkpoint, estimate_num_partitions

RESOURCES = ("classroom", "instructor")
TIMELINE = ("resource", "branch_id", "resource_name")
STATE = ("starts", "started", "running", "chain", "shared")
COLUMNS = ("session_id", *TIMELINE, "clashes", "shared_minutes", "clash_group")

MAX_USES_TOGETHER = 20_000


def schedule_clashes(sessions: DataFrame) -> DataFrame:
    """Return one row per session and ``resource`` with an overlap in the same branch. Intervals are half-open.

    ``clashes`` counts the other sessions it overlaps, and ``shared_minutes`` is how long it overlaps at least one.
    ``clash_group`` is the smallest id among transitively overlapping sessions. Canceled and deleted sessions are
    excluded, as are those without a branch or a positive duration. Timestamps are compared without a time zone.
    """
    bookings = _resource_uses(sessions)
    timeline_counts = checkpoint(bookings.groupBy(*TIMELINE).count())
    total_count, max_count = timeline_counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    num_partitions = estimate_num_partitions(sessions.sparkSession, 2 * total_count)
    if max_count <= MAX_USES_TOGETHER:
        return _find_clashes_windowed(bookings, num_partitions)
    skewed_keys = timeline_counts.filter(f"count > {MAX_USES_TOGETHER}")
    joined = lookup_join(
        bookings, skewed_keys, TIMELINE, "left", key_counts=skewed_keys
    )
    unskewed = _find_clashes_windowed(
        joined.filter("count IS NULL").drop("count"), num_partitions
    )
    return unskewed.unionByName(
        _find_clashes_distributed(
            checkpoint(joined.filter("count IS NOT NULL").drop("count"))
        )
    )


def _find_clashes_windowed(bookings: DataFrame, num_partitions: int) -> DataFrame:
    """Find overlaps using windows that share one shuffle by timeline. Non-overlapping bookings are dropped first."""
    timeline = Window.partitionBy(*TIMELINE)
    by_start = timeline.orderBy("start", "end")
    window_cols = {
        "place": F.row_number().over(by_start),
        "reach": F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)),
        "next_start": F.lead("start").over(by_start),
    }
    overlapping = (
        bookings.repartition(num_partitions, *TIMELINE)
        .withColumns(window_cols)
        .filter("start < reach OR next_start < end")
    )
    events = overlapping.selectExpr(
        *TIMELINE,
        "session_id",
        "place",
        "stack(2, start, 1, end, -1) AS (moment, step)",
    )

    # End events sort before start events at the same timestamp.
    by_event_time = timeline.orderBy("moment", "step", "place")
    cumulative_window = by_event_time.rowsBetween(Window.unboundedPreceding, 0)
    event_states = events.withColumns(
        {
            "running": F.sum("step").over(cumulative_window),
            "started": F.expr("count_if(step = 1)").over(cumulative_window),
            "previous": F.lag("moment").over(by_event_time),
        }
    ).withColumns(
        {
            "chain": F.expr("count_if(step = 1 AND running = 1)").over(
                cumulative_window
            ),
            "shared": F.expr(
                "sum(moment - IF(running - step > 1, previous, moment))"
            ).over(cumulative_window),
        }
    )

    # This ordering puts each end event right after its start, and each overlap group's smallest id first.
    by_booking = Window.partitionBy(*TIMELINE, "chain").orderBy(
        F.asc_nulls_last("session_id"), "place", "moment"
    )
    paired = event_states.withColumns(
        {
            "at_end": F.lead(F.struct("started", "shared")).over(by_booking),
            "clash_group": F.first("session_id").over(
                by_booking.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )
    metrics = {
        "clashes": F.expr("at_end.started - (started - running) - 1"),
        "shared_minutes": F.expr(
            "double(CAST(at_end.shared - shared AS decimal(20, 6))) / 60"
        ),
    }
    return paired.filter("step = 1").withColumns(metrics).select(*COLUMNS)


def _find_clashes_distributed(bookings: DataFrame) -> DataFrame:
    epoch_seconds_sql = (
        "CAST({} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(20, 6))"
    )
    bookings = bookings.withColumns(
        {side: F.expr(epoch_seconds_sql.format(side)) for side in ("start", "end")}
    )
    states = _sweep_timelines(bookings)
    can_broadcast = fits_broadcast(states)
    for side in ("start", "end"):
        state_lookup = states.selectExpr(
            *TIMELINE, f"second AS {side}", f"struct({', '.join(STATE)}) AS at_{side}"
        )
        counts = states.selectExpr(*TIMELINE, f"second AS {side}", f"{side}s AS count")
        bookings = lookup_join(
            bookings,
            state_lookup,
            [*TIMELINE, side],
            "inner",
            key_counts=counts,
            small=can_broadcast,
        )
    metrics = bookings.selectExpr(
        "session_id",
        *TIMELINE,
        "at_end.started - at_end.starts - (at_start.started - at_start.running) - 1 AS clashes",
        "double(at_end.shared - at_start.shared) / 60 AS shared_minutes",
        "at_start.chain",
    )
    group_keys = [*TIMELINE, "chain"]
    group_stats = states.groupBy(group_keys).agg(
        F.expr("min(first_id) AS clash_group"), F.expr("sum(starts) AS count")
    )
    groups = group_stats.filter("count > 1")
    clashes = lookup_join(
        metrics.filter("clashes > 0"),
        groups,
        group_keys,
        "inner",
        key_counts=groups,
        small=can_broadcast,
    )
    return clashes.select(*COLUMNS)


def _resource_uses(sessions: DataFrame) -> DataFrame:
    """Unpivot valid sessions to one row per session and resource, with its ``start`` and ``end``."""
    valid = sessions.filter(
        "canceled IS NOT TRUE AND deleted IS NOT TRUE AND branch_id IS NOT NULL AND end_time_local > start_time_local"
    )
    intervals = valid.selectExpr(
        "session_id",
        "branch_id",
        *RESOURCES,
        "start_time_local AS start",
        "end_time_local AS end",
    )
    return unpivot_columns(
        intervals,
        RESOURCES,
        "resource",
        "resource_name",
        ["session_id", "branch_id", "start", "end"],
    )


def _sweep_timelines(bookings: DataFrame) -> DataFrame:
    """Compute each timeline's state after every event time. ``first_id`` is the smallest session id starting then."""
    events_sql = "stack(2, start, true, session_id, end, false, NULL) AS (second, opens, starter)"
    events = bookings.selectExpr(*TIMELINE, events_sql)
    event_counts = events.groupBy(*TIMELINE, "second").agg(
        F.expr("count_if(opens) AS starts"),
        F.expr("count_if(NOT opens) AS ends"),
        F.expr("min(starter) AS first_id"),
    )
    concurrency = running_totals(
        event_counts, {"running": "starts - ends"}, ["second"], TIMELINE
    ).drop("whole_running")
    # For each interval with two or more active sessions, subtract its start time and add its end time.
    increments = {
        "started": "starts",
        "chain": "int(starts > 0 AND starts = running)",
        "stretches": "second * (int(running - starts + ends > 1) - int(running > 1))",
    }
    cumulative = running_totals(concurrency, increments, ["second"], TIMELINE)
    states = cumulative.withColumn(
        "shared", F.expr("stretches + IF(running > 1, second, 0)")
    )
    return checkpoint(states.select(*TIMELINE, "second", "ends", "first_id", *STATE))
