"""DuckDB SQL for the stored report queries."""


def build_weekly_cte(report_type: str, entity_column: str) -> str:
    """Build the ``weekly`` CTE: report rows deduplicated by branch, entity and week, with each valid week's Monday."""
    return f"""weekly AS (
    SELECT *,
        try(CAST(date_trunc('week', make_date(CAST(week_key[:4] AS INT), 1, 4)) AS DATE)
            + 7 * (CAST(week_key[5:] AS INT) - 1)) AS monday,
        CASE WHEN strftime(monday, '%G%V') = week_key THEN monday END AS week_start
    FROM stored_report WHERE report_type = '{report_type}' AND {entity_column} IS NOT NULL
    QUALIFY report_id = max(report_id) OVER (PARTITION BY branch_id, week_key, {entity_column})
)"""


REPORT_AUDIT = """
SELECT branch_id, week_key,
    count(*) FILTER (report_type = 'classDetail') AS detail_rows,
    count(*) FILTER (report_type = 'instructor') AS instructor_rows,
    count(*) FILTER (report_type = 'class') AS class_rows,
    count(*) - count(DISTINCT [report_type, slot, class_name, class_type, instructor]) AS repeated_rows,
    count(*) FILTER (mar IS NULL OR isnan(mar)) AS blank_rows,
    detail_rows > 0 AND instructor_rows > 0 AND class_rows > 0 AND repeated_rows = 0 AND blank_rows = 0 AS sound
FROM stored_report GROUP BY branch_id, week_key
"""

INSTRUCTOR_RANKING = f"""
WITH {build_weekly_cte("instructor", "instructor")},
scores AS (
    SELECT branch_id, instructor, count(*) AS weeks, CAST(sum(num_classes) AS BIGINT) AS sessions,
        sum(mar * num_classes) / sum(num_classes) AS score
    FROM weekly WHERE isfinite(mar) AND num_classes > 0 GROUP BY ALL
)
SELECT *,
    CAST(row_number() OVER (PARTITION BY branch_id ORDER BY round(score, 6) DESC, instructor) AS INT) AS branch_rank
FROM scores
"""

INSTRUCTOR_TREND = f"""
WITH {build_weekly_cte("instructor", "instructor")}, usable AS (SELECT * FROM weekly WHERE isfinite(mar))
SELECT own.branch_id, own.instructor, own.week_key, own.week_start, own.mar,
    max(own.mar - other.mar) FILTER (own.week_start - other.week_start = 7) AS mar_change,
    avg(other.mar) AS mar_4_weeks,
    CAST(count(*) AS INT) AS weeks_in_mean
FROM usable AS own JOIN usable AS other ON own.branch_id = other.branch_id AND own.instructor = other.instructor
    AND own.week_start - other.week_start BETWEEN 0 AND 21
GROUP BY ALL
"""

WEAK_STREAKS = f"""
WITH {build_weekly_cte("class", "class_name")},
weak AS (
    SELECT *, week_start - lag(week_start) OVER (PARTITION BY branch_id, class_name ORDER BY week_start) AS days_since
    FROM weekly WHERE mar_p95 < 0 AND week_start IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (days_since IS DISTINCT FROM 7)
        OVER (PARTITION BY branch_id, class_name ORDER BY week_start) AS streak
    FROM weak
)
SELECT branch_id, class_name, min(week_key) AS first_week, max(week_key) AS last_week,
    CAST(count(*) AS INT) AS weeks, CAST(coalesce(sum(num_classes), 0) AS BIGINT) AS sessions
FROM numbered GROUP BY branch_id, class_name, streak HAVING count(*) >= 2
"""
