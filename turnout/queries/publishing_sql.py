"""DuckDB SQL for the single-fit report (no bootstrap resampling)."""

from turnout.queries.bias_sql import ADJUSTED_CTE, DECISION_CTE, INITIAL_PROFILE_CTE
from turnout.queries.fitting_sql import FITTED_CTE

SINGLE_FIT_REPORT = f"""
WITH {FITTED_CTE}, {INITIAL_PROFILE_CTE}, {DECISION_CTE}, {ADJUSTED_CTE},
chosen AS MATERIALIZED (
    SELECT *, false AS refitted FROM fitted WHERE NOT (SELECT refit FROM decision)
    UNION ALL BY NAME SELECT *, true AS refitted FROM adjusted WHERE (SELECT refit FROM decision)
),
stacked AS (
    SELECT 'classDetail' AS report_type, * FROM chosen
    WHERE class_name IS NOT NULL AND class_type IS NOT NULL AND instructor IS NOT NULL
    UNION ALL BY NAME
    SELECT 'instructor' AS report_type, * EXCLUDE (slot, class_name, class_type) FROM chosen
    WHERE instructor IS NOT NULL
    UNION ALL BY NAME
    SELECT 'class' AS report_type, * EXCLUDE (slot, class_type, instructor) FROM chosen
    WHERE class_name IS NOT NULL
)
SELECT report_type, branch_id, CAST(branch_id AS VARCHAR) AS branch_name, report_month, week_key,
    slot, class_name, class_type, instructor,
    median(head_count) AS median_attendance, median(residual) AS mar, avg(residual) AS mar_mean,
    max(residual) - min(residual) AS mar_range, count(*) AS num_classes, sum(head_count) AS total_attendance, refitted
FROM stacked GROUP BY ALL
"""
