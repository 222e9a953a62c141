"""The class-bias queries in DuckDB SQL."""

from turnout.queries.cleaning_sql import MODELLED_CTE
from turnout.queries.fitting_sql import FITTED_CTE, build_scored_cte


def profile(cte_name: str, detail_table: str) -> str:
    """Build a CTE named ``cte_name`` that computes the bias profile of the rows in ``detail_table``."""
    return f"""{cte_name} AS MATERIALIZED (
    SELECT class_name, count(*) AS detail_rows,
        count(*) FILTER (mar > 1e-6 AND NOT isnan(mar)) / count(*) AS positive_ratio,
        count(DISTINCT instructor) AS instructors,
        CASE WHEN instructors > 1 AND positive_ratio < 0.1 THEN 'low'
             WHEN instructors > 1 AND positive_ratio > 0.9 THEN 'high' END AS bias
    FROM {detail_table} WHERE class_name IS NOT NULL GROUP BY class_name
)"""


def detail_rows(residuals_table: str) -> str:
    """Build a subquery that computes the median residual of each detail group in ``residuals_table``."""
    return f"""(
    SELECT branch_id, week_key, slot, class_name, class_type, instructor, median(residual) AS mar
    FROM {residuals_table} WHERE class_type IS NOT NULL AND instructor IS NOT NULL GROUP BY ALL
)"""


STORED_PROFILE_CTE = profile(
    "profile", "(SELECT * FROM stored_report WHERE report_type = 'classDetail')"
)
INITIAL_PROFILE_CTE = profile("profile", detail_rows("fitted"))

DECISION_CTE = """decision AS (
    SELECT count(*) AS classes,
        count(*) FILTER (bias = 'low') AS low_classes,
        count(*) FILTER (bias = 'high') AS high_classes,
        low_classes / nullif(classes, 0) AS low_share,
        high_classes / nullif(classes, 0) AS high_share,
        coalesce(low_share + high_share >= CAST(0.1 AS DOUBLE), false) AS refit
    FROM profile
)"""

ADJUSTED_CTE = f"""labelled AS MATERIALIZED (
    SELECT modelled.*, CASE bias WHEN 'low' THEN 'Group1' WHEN 'high' THEN 'Group2' ELSE 'Group0' END AS adjustment
    FROM modelled LEFT JOIN profile USING (class_name)
),
{build_scored_cte("adjusted", "labelled", third="adjustment")}"""

BIAS_PROFILE = f"WITH {STORED_PROFILE_CTE} SELECT * FROM profile"

REFIT_DECISION = f"WITH {STORED_PROFILE_CTE}, {DECISION_CTE} SELECT * FROM decision"

ADJUSTED_ATTENDANCE = f"""
WITH RECURSIVE {MODELLED_CTE}, {STORED_PROFILE_CTE}, {ADJUSTED_CTE}
SELECT session_id, adjustment, head_count, expected, residual FROM adjusted
"""

BIAS_CHANGE = f"""
WITH {FITTED_CTE}, {INITIAL_PROFILE_CTE}, {ADJUSTED_CTE}, {profile("afterwards", detail_rows("adjusted"))}
SELECT class_name, profile.detail_rows, profile.positive_ratio AS ratio_before, profile.bias AS bias_before,
    afterwards.positive_ratio AS ratio_after, afterwards.bias AS bias_after
FROM profile JOIN afterwards USING (class_name)
"""
