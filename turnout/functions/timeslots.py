"""Column expressions for hour buckets, weekday buckets and the room key."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
WORKING_DAYS = DAY_NAMES[:5]
WEEKEND_DAYS = DAY_NAMES[5:]

# Time-of-day and day-of-week buckets used by the model, and fallback labels for unmatched values.
HOUR_GROUPS = {
    "Early morning": (5, 6, 7),
    "Morning": (8, 9, 10, 11),
    "Noon": (12,),
    "Afternoon": (13, 14, 15, 16),
    "Evening": (17, 18),
    "Night": (0, 1, 2, 3, 4, 19, 20, 21, 22, 23),
}
WEEKDAY_GROUPS = {
    "M-W": ("Monday", "Tuesday", "Wednesday"),
    "Thursday": ("Thursday",),
    "Friday": ("Friday",),
    "Saturday": ("Saturday",),
    "Sunday": ("Sunday",),
}
NULL_GROUP = "null"
UNMATCHED_SLOT = "noMatch"


def _build_bucket_expr(
    column: str, buckets: Mapping[str, Iterable[int | str]], default_expr: str
) -> str:
    clauses = (
        f"WHEN {column} IN ({', '.join(map(repr, values))}) THEN {label!r}"
        for label, values in buckets.items()
    )
    return f"CASE {' '.join(clauses)} ELSE {default_expr} END"


def hour_group(hour_col: str) -> Column:
    """Return the time-of-day bucket, or the string "null" for anything other than 0 to 23."""
    return F.expr(_build_bucket_expr(hour_col, HOUR_GROUPS, repr(NULL_GROUP)))


def weekday_group(weekday_col: str) -> Column:
    """Return the day-of-week bucket, or the string "null" for anything other than an exact English day name."""
    return F.expr(_build_bucket_expr(weekday_col, WEEKDAY_GROUPS, repr(NULL_GROUP)))


def slot(hour_col: str, weekday_col: str) -> Column:
    """Return the report time slot: a time-of-day bucket on working days, or the day name on weekends."""
    weekday_slots = {
        f"Weekday {label.title()}": hours for label, hours in HOUR_GROUPS.items()
    }
    return F.expr(
        f"CASE WHEN {weekday_col} IN {WORKING_DAYS} THEN {_build_bucket_expr(hour_col, weekday_slots, repr(UNMATCHED_SLOT))} "
        f"WHEN {weekday_col} IN {WEEKEND_DAYS} AND {hour_col} BETWEEN 0 AND 23 THEN {weekday_col} ELSE {UNMATCHED_SLOT!r} END"
    )


def weekday_label(weekday_col: str) -> Column:
    """Return a sortable label from 0_Mon to 6_Sun, or null for anything other than an exact day name."""
    labels = {f"{index}_{name[:3]}": (name,) for index, name in enumerate(DAY_NAMES)}
    return F.expr(_build_bucket_expr(weekday_col, labels, "NULL"))


def day_name(time_col: str) -> Column:
    """Return the full English weekday name of a timestamp."""
    return F.expr(f"element_at(array{DAY_NAMES}, weekday({time_col}) + 1)")


def room_key(branch_col: str, classroom_col: str) -> Column:
    """Return a composite room key that is unique across branches, or null if either input is null."""
    return F.expr(f"concat(CAST({branch_col} AS STRING), '_', {classroom_col})")
