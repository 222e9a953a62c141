"""DuckDB SQL for the reliability queries."""

from turnout.queries.cleaning_sql import MODELLED_CTE
from turnout.queries.fitting_sql import (
    CELL_KEY_EXPR,
    FITTED_WITHOUT_TYPOS_CTE,
    build_scored_cte,
)

SPLIT_HALF_AGREEMENT = f"""
WITH RECURSIVE {MODELLED_CTE},
halves AS (SELECT *, CAST(week_key AS BIGINT) % 2 AS half FROM modelled),
{build_scored_cte("fitted", "halves", f"half || {CELL_KEY_EXPR}", "half || model_month")},
members AS (
    SELECT 'classDetail' AS report_type, [slot, class_name, class_type, instructor] AS unit, * FROM fitted
    UNION ALL SELECT 'instructor', [instructor], * FROM fitted
    UNION ALL SELECT 'class', [class_name], * FROM fitted
),
ratings AS (
    SELECT report_type, branch_id, unit,
        median(residual) FILTER (half = 0) AS even, median(residual) FILTER (half = 1) AS odd
    FROM members WHERE list_count(unit) = len(unit)
    GROUP BY ALL HAVING count(DISTINCT half) = 2
)
SELECT report_type, branch_id, count(*) AS units,
    CASE WHEN count(*) >= 3 AND max(even) - min(even) >= 0.001 AND max(odd) - min(odd) >= 0.001
        THEN corr(even, odd) END AS correlation,
    avg(abs(even - odd)) AS mean_abs_gap
FROM ratings GROUP BY GROUPING SETS ((report_type, branch_id), (report_type))
"""

COMPARISON_GROUPS = f"""
WITH RECURSIVE {MODELLED_CTE},
shares AS MATERIALIZED (
    SELECT branch_id, instructor, {CELL_KEY_EXPR} AS cell,
        count(*) OVER (PARTITION BY cell, instructor) / count(*) OVER (PARTITION BY cell) AS share
    FROM modelled QUALIFY instructor IS NOT NULL
),
taught AS (SELECT DISTINCT branch_id, instructor, cell FROM shares),
links AS MATERIALIZED (
    SELECT DISTINCT a.branch_id, a.instructor, b.instructor AS other FROM taught a JOIN taught b USING (cell)
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT r.branch_id, r.instructor, l.other
    FROM reached r JOIN links l ON r.branch_id = l.branch_id AND r.other = l.instructor
),
circles AS (
    SELECT branch_id, instructor, min(other) AS comparison_group, count(*) AS group_size FROM reached GROUP BY ALL
)
SELECT branch_id, instructor, count(*) AS sessions, avg(share) AS own_share,
    count(*) FILTER (share = 1) AS solo_sessions, comparison_group, group_size
FROM shares JOIN circles USING (branch_id, instructor) GROUP BY ALL
"""

CREDIBLE_LIFTS = f"""
WITH {FITTED_WITHOUT_TYPOS_CTE},
members AS (
    SELECT 'classDetail' AS report_type, branch_id, slot, class_name, class_type, instructor, head_count, expected
    FROM fitted WHERE slot || class_name || class_type || instructor IS NOT NULL
    UNION ALL BY NAME
    SELECT 'instructor' AS report_type, branch_id, instructor, head_count, expected
    FROM fitted WHERE instructor IS NOT NULL
    UNION ALL BY NAME
    SELECT 'class' AS report_type, branch_id, class_name, head_count, expected
    FROM fitted WHERE class_name IS NOT NULL
),
centred AS (
    SELECT *, head_count / expected - sum(head_count) OVER unit / sum(expected) OVER unit AS deviation
    FROM members WHERE expected >= 1e-6
    WINDOW unit AS (PARTITION BY report_type, branch_id, slot, class_name, class_type, instructor)
),
units AS MATERIALIZED (
    SELECT report_type, branch_id, slot, class_name, class_type, instructor, count(*) AS sessions,
        sum(head_count) AS observed_total, sum(expected) AS expected_total, sum(head_count) / sum(expected) AS lift,
        sum(expected * deviation * deviation) AS scatter
    FROM centred GROUP BY ALL
),
pooled AS (
    SELECT report_type, sum(observed_total) / sum(expected_total) AS chain_lift, sum(expected_total) AS weight,
        sum(scatter) / nullif(sum(sessions - 1), 0) AS noise
    FROM units GROUP BY ALL
),
variances AS (
    SELECT report_type, chain_lift, noise,
        sum(expected_total * pow(lift - chain_lift, 2)) - (count(*) - 1) * noise AS surplus,
        CASE WHEN surplus > 1e-6 THEN surplus / sum(expected_total * (1 - expected_total / weight)) END AS signal
    FROM units JOIN pooled USING (report_type) GROUP BY report_type, chain_lift, noise
)
SELECT units.* EXCLUDE (scatter), coalesce(expected_total / (expected_total + noise / signal), 0) AS credibility,
    credibility * lift + (1 - credibility) * chain_lift AS credible_lift,
    sqrt(signal * (1 - credibility)) AS standard_error
FROM units JOIN variances USING (report_type)
"""
