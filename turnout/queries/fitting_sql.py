"""DuckDB SQL for the single-fit queries. These use iterative proportional fitting instead of Newton's method."""

from turnout.queries.cleaning_sql import IN_WINDOW, IS_LIVE, MODELLED_CTE, WINDOW_END

FIT_ITERATIONS = 200
TIME_KEY_EXPR = "hour_group || '|' || weekday_group"
CELL_KEY_EXPR = f"room || '|' || {TIME_KEY_EXPR}"


def build_scored_cte(
    cte_name: str,
    sessions_table: str,
    first: str = CELL_KEY_EXPR,
    second: str = "model_month",
    third: str = "0",
) -> str:
    """Build CTE ``cte_name``, which adds ``expected`` and ``residual`` to ``sessions_table`` using a three-factor model.

    The steps cycle through the factors, each scaling the fitted totals to match one factor's observed marginal totals.
    """
    return f"""{cte_name}_steps AS (
    SELECT 0 AS step, CAST({first} AS VARCHAR) AS a, CAST({second} AS VARCHAR) AS b, CAST({third} AS VARCHAR) AS c,
        count(*) AS held, sum(head_count) AS observed, CAST(1 AS DOUBLE) AS mean, CAST(1 AS DOUBLE) AS second_effect
    FROM {sessions_table} GROUP BY a, b, c
    UNION ALL
    SELECT step + 1, a, b, c, held, observed, mean * scale, second_effect * if(step % 3 = 1, scale, 1)
    FROM (
        SELECT *, coalesce(sum(observed) OVER level / nullif(sum(held * mean) OVER level, 0), 0) AS scale
        FROM {cte_name}_steps WHERE step < {3 * FIT_ITERATIONS}
        WINDOW level AS (PARTITION BY [a, b, c][step % 3 + 1])
    )
),
{cte_name} AS MATERIALIZED (
    SELECT {sessions_table}.*, mean AS expected, head_count - mean AS residual, second_effect
    FROM {sessions_table} JOIN {cte_name}_steps ON step = {3 * FIT_ITERATIONS}
        AND a = CAST({first} AS VARCHAR) AND b = CAST({second} AS VARCHAR) AND c = CAST({third} AS VARCHAR)
)"""


def predicted(fitted_table: str, sessions_table: str) -> str:
    """Build the ``predicted`` CTE, which adds ``basis`` and ``expected`` to ``sessions_table`` using the fit in ``fitted_table``."""
    rate_expr = "coalesce(sum(head_count) / nullif(sum(second_effect), 0), 0)"
    return f"""cells AS (SELECT room, hour_group, weekday_group, {rate_expr} AS cell_rate FROM {fitted_table} GROUP BY ALL),
rooms AS (SELECT room, {rate_expr} AS room_rate FROM {fitted_table} GROUP BY ALL),
months AS (SELECT model_month, max(second_effect) AS effect FROM {fitted_table} GROUP BY ALL),
predicted AS (
    SELECT {sessions_table}.*,
        CASE WHEN cell_rate IS NOT NULL THEN 'cell' WHEN room_rate IS NOT NULL THEN 'room' ELSE 'none' END AS basis,
        coalesce(cell_rate, room_rate) * coalesce(effect, (SELECT arg_max(effect, model_month) FROM months)) AS expected
    FROM {sessions_table} LEFT JOIN cells USING (room, hour_group, weekday_group)
    LEFT JOIN rooms USING (room) LEFT JOIN months USING (model_month)
)"""


FITTED_CTE = f"RECURSIVE {MODELLED_CTE}, {build_scored_cte('fitted', 'modelled')}"

FACTOR_CODES = f"""
WITH {MODELLED_CTE}
SELECT session_id,
    dense_rank() OVER (ORDER BY model_month) - 1 AS month_code,
    dense_rank() OVER (ORDER BY room) - 1 AS room_code,
    dense_rank() OVER (ORDER BY hour_group, weekday_group) - 1 AS time_code,
    dense_rank() OVER (ORDER BY room, hour_group, weekday_group) - 1 AS cell_code
FROM modelled
"""

LEVEL_MISS_PROBABILITIES = f"""
WITH {MODELLED_CTE},
levels AS (
    SELECT factor, level_value, count(*) AS sessions,
        pow(1 - count(*) / (SELECT count(*) FROM modelled), (SELECT count(*) FROM modelled)) AS chance
    FROM modelled UNPIVOT (level_value FOR factor IN (model_month, room, hour_group, weekday_group))
    GROUP BY factor, level_value
)
SELECT factor, level_value, sessions, if(chance < 1e-12, 0, chance) AS miss_chance, chance > 0.01 AS rare FROM levels
"""

EXPECTED_ATTENDANCE = (
    f"WITH {FITTED_CTE} SELECT session_id, head_count, expected, residual FROM fitted"
)

MODEL_COMPARISON = f"""
WITH {FITTED_CTE}, {build_scored_cte("by_room", "modelled", first="room")}, {build_scored_cte("by_time", "modelled", first="room", third=TIME_KEY_EXPR)},
means AS (
    SELECT 'constant' AS model, head_count AS y, avg(head_count) OVER () AS m FROM modelled
    UNION ALL SELECT 'month', head_count, avg(head_count) OVER (PARTITION BY model_month) FROM modelled
    UNION ALL SELECT 'month_room', head_count, expected FROM by_room
    UNION ALL SELECT 'month_room_time', head_count, expected FROM by_time
    UNION ALL SELECT 'month_cell', head_count, expected FROM fitted
)
SELECT model, count(*) AS sessions,
    2 * sum(if(y > 0, y * ln(y / m), 0) - (y - m)) AS deviance,
    sum(if(m > 0, (y - m) * (y - m) / m, 0)) AS pearson_chi2,
    avg(abs(y - m)) AS mean_abs_error
FROM means GROUP BY model
"""

CLASS_SLOT_PERFORMANCE = f"""
WITH {FITTED_CTE}
SELECT class_name, slot, count(*) AS sessions, count(DISTINCT branch_id) AS branches,
    sum(head_count) AS observed_total, sum(expected) AS expected_total,
    CASE WHEN expected_total >= 1e-6 THEN observed_total / expected_total END AS lift,
    median(residual) AS median_residual
FROM fitted WHERE class_name IS NOT NULL GROUP BY class_name, slot
"""

HOLDOUT_ACCURACY = f"""
WITH RECURSIVE {MODELLED_CTE},
training AS (SELECT * FROM modelled WHERE week_key != '202507'),
held_out AS (SELECT * FROM modelled WHERE week_key = '202507'),
{build_scored_cte("trained", "training")}, {predicted("trained", "held_out")},
averages AS (SELECT branch_id, avg(head_count) AS average FROM training GROUP BY branch_id)
SELECT branch_id, count(*) AS sessions, count(expected) AS scored,
    avg(head_count - expected) AS mean_error,
    avg(abs(head_count - expected)) AS mean_abs_error,
    sqrt(avg(pow(head_count - expected, 2))) AS rmse,
    avg(abs(head_count - average)) FILTER (expected IS NOT NULL) AS baseline_abs_error
FROM predicted LEFT JOIN averages USING (branch_id) GROUP BY branch_id
"""

UPCOMING_FORECAST = f"""
WITH {FITTED_CTE}, upcoming AS (SELECT * FROM featured WHERE start_time_local > {WINDOW_END} AND {IS_LIVE}),
{predicted("fitted", "upcoming")}
SELECT session_id, basis, expected FROM predicted
"""

STAND_IN_ATTENDANCE = f"""
WITH {FITTED_CTE},
covered AS (
    SELECT * FROM judged ANTI JOIN removed USING (class_name)
    WHERE {IN_WINDOW} AND sub_for IS NOT NULL AND canceled IS NOT TRUE AND deleted IS NOT TRUE
        AND failed_if_live IS NULL AND head_count >= 0
),
{predicted("fitted", "covered")}
SELECT branch_id, sub_for AS stood_in_for, count(*) AS sessions,
    sum(head_count) AS observed_total, sum(expected) AS expected_total,
    CASE WHEN expected_total >= 1e-6 THEN observed_total / expected_total END AS lift
FROM predicted WHERE basis != 'none' GROUP BY branch_id, sub_for
"""

BRANCH_DISPERSION = f"""
WITH {FITTED_CTE}
SELECT branch_id, count(*) AS sessions, count(DISTINCT {CELL_KEY_EXPR}) AS cells,
    sum(pow(residual, 2) / expected) AS pearson_chi2, pearson_chi2 / nullif(sessions - cells, 0) AS dispersion
FROM fitted WHERE expected >= 1e-6 GROUP BY branch_id
"""

SUSPECT_HEAD_COUNTS = f"""
WITH {FITTED_CTE}
SELECT session_id, branch_id, week_key, class_name, instructor, head_count,
    second_effect * sum(head_count) OVER rest / nullif(sum(second_effect) OVER rest, 0) AS usual,
    count(*) OVER rest AS peers
FROM fitted
WINDOW rest AS (
    PARTITION BY {CELL_KEY_EXPR}
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY peers >= 3 AND head_count > 4 * usual AND head_count > usual + 20
"""

FITTED_WITHOUT_TYPOS_CTE = f"""RECURSIVE {MODELLED_CTE},
plausible AS MATERIALIZED (
    SELECT * FROM modelled
    WINDOW rest AS (PARTITION BY {CELL_KEY_EXPR} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
    QUALIFY count(*) OVER rest < 3
        OR head_count <= 4 * avg(head_count) OVER rest OR head_count <= avg(head_count) OVER rest + 20
),
{build_scored_cte("fitted", "plausible")}"""
