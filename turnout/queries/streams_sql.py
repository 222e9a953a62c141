"""DuckDB SQL for the expected output of the streaming jobs after all input has been processed."""

from turnout.queries.cleaning_sql import IS_COUNTED, PREPARED_CTE, SESSION_COLUMNS
from turnout.queries.features_sql import HOUR_GROUP, WEEKDAY_GROUP
from turnout.queries.fitting_sql import FITTED_CTE, predicted

PREPARED_HISTORY = f"""
WITH {PREPARED_CTE}
SELECT session_id, start_time_local, end_time_local, {SESSION_COLUMNS}
FROM judged WHERE failed IS NULL AND start_time_local IS NOT NULL AND end_time_local IS NOT NULL
"""

UPDATE_SCORES = f"""
WITH {FITTED_CTE},
versions AS (
    SELECT DISTINCT update_id, session_id, head_count, strftime(start_time_local, '%Y%m') AS model_month,
        branch_id || '_' || classroom AS room, {HOUR_GROUP} AS hour_group, {WEEKDAY_GROUP} AS weekday_group
    FROM session_updates WHERE {IS_COUNTED} AND head_count >= 0 AND start_time_local IS NOT NULL
),
{predicted("fitted", "versions")}
SELECT update_id, session_id, head_count, basis, expected, head_count - expected AS residual FROM predicted
"""
