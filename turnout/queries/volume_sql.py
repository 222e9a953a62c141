"""The volume queries in DuckDB SQL."""

from turnout.queries.cleaning_sql import IS_COUNTED
from turnout.queries.exchange_sql import MERGED_SCHEDULE
from turnout.queries.features_sql import WEEK_KEY

IS_VOLUME_ELIGIBLE = (
    f"{IS_COUNTED} AND branch_id IS NOT NULL AND start_time_local IS NOT NULL"
)


def build_branch_weeks_sql(sessions_table: str) -> str:
    """Build SQL that aggregates class counts and attendance by branch and week from ``sessions_table``."""
    return f"""
SELECT branch_id, {WEEK_KEY} AS week_key, count(*) AS num_classes, sum(head_count) AS total_attendance
FROM {sessions_table} WHERE {IS_VOLUME_ELIGIBLE} GROUP BY ALL
"""


UPDATED_BRANCH_WEEKS = build_branch_weeks_sql(f"({MERGED_SCHEDULE})")

WEEKLY_VOLUME = f"""
WITH counted AS (SELECT *, {WEEK_KEY} AS week_key FROM class_sessions WHERE {IS_VOLUME_ELIGIBLE}),
stacked AS (
    SELECT 'chain' AS grain, week_key, head_count FROM counted
    UNION ALL BY NAME SELECT 'branch' AS grain, week_key, branch_id, head_count FROM counted
    UNION ALL BY NAME
    SELECT 'instructor' AS grain, week_key, branch_id, instructor, head_count FROM counted WHERE instructor IS NOT NULL
    UNION ALL BY NAME
    SELECT 'class' AS grain, week_key, branch_id, class_name, head_count FROM counted WHERE class_name IS NOT NULL
)
SELECT grain, week_key, branch_id, instructor, class_name,
    count(*) AS num_classes, sum(head_count) AS total_attendance, median(head_count) AS median_attendance
FROM stacked GROUP BY ALL
"""

UPDATE_IMPACT = f"""
SELECT branch_id, week_key,
    coalesce(earlier.num_classes, 0) AS classes_before, coalesce(later.num_classes, 0) AS classes_after,
    coalesce(earlier.total_attendance, 0) AS attendance_before, coalesce(later.total_attendance, 0) AS attendance_after
FROM ({build_branch_weeks_sql("class_sessions")}) AS earlier
FULL JOIN ({UPDATED_BRANCH_WEEKS}) AS later USING (branch_id, week_key)
WHERE classes_before != classes_after OR abs(attendance_before - attendance_after) > 1e-6
"""
