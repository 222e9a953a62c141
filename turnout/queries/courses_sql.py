"""The course queries in DuckDB SQL. Candidate change points are evaluated with a self-join instead of running sums."""

from turnout.queries.fitting_sql import FITTED_WITHOUT_TYPOS_CTE

COURSE_KEY_COLUMNS = "branch_id, room, hour_group, weekday_group, class_name"

COURSE_WEEKS_CTE = f"""{FITTED_WITHOUT_TYPOS_CTE},
iso_weeks AS (SELECT session_id, strftime(start_time_local, '%G%V') AS week FROM class_sessions),
course_weeks AS MATERIALIZED (
    SELECT {COURSE_KEY_COLUMNS}, week, sum(head_count) AS observed, sum(expected) AS weight,
        CASE WHEN count(DISTINCT instructor) = 1 AND count(instructor) = count(*) THEN min(instructor) END AS teacher
    FROM fitted JOIN iso_weeks USING (session_id)
    WHERE class_name IS NOT NULL AND expected >= 1e-6 GROUP BY ALL
)"""

ATTENDANCE_SHIFTS = f"""
WITH {COURSE_WEEKS_CTE},
levelled AS (
    SELECT {COURSE_KEY_COLUMNS}, cut.week AS first_week, own.week >= cut.week AS later, own.observed, own.weight,
        sum(own.observed) OVER side / sum(own.weight) OVER side AS height
    FROM course_weeks own JOIN course_weeks cut USING ({COURSE_KEY_COLUMNS})
    WINDOW side AS (PARTITION BY {COURSE_KEY_COLUMNS}, cut.week, own.week >= cut.week)
),
cuts AS (
    SELECT {COURSE_KEY_COLUMNS}, first_week, count(*) FILTER (NOT later) AS weeks_before, count(*) FILTER (later) AS weeks_after,
        min(height) FILTER (NOT later) AS lift_before, min(height) FILTER (later) AS lift_after,
        sum(pow(observed - height * weight, 2) / weight) AS misfit, sum(observed) / sum(weight) AS lift,
        1 / sum(weight) FILTER (later) + 1 / sum(weight) FILTER (NOT later) AS thinness
    FROM levelled GROUP BY ALL HAVING least(weeks_before, weeks_after) >= 3
)
SELECT * EXCLUDE (misfit, lift, thinness),
    (lift_after - lift_before) / sqrt(thinness * greatest(lift, misfit / (weeks_before + weeks_after - 2))) AS score
FROM cuts WHERE lift > 0
QUALIFY row_number() OVER (PARTITION BY {COURSE_KEY_COLUMNS} ORDER BY round(misfit, 6), first_week) = 1 AND abs(score) >= 4
"""

INSTRUCTOR_HANDOVERS = f"""
WITH {COURSE_WEEKS_CTE},
numbered_weeks AS (
    SELECT *, row_number() OVER (PARTITION BY {COURSE_KEY_COLUMNS} ORDER BY week) AS turn,
        turn - row_number() OVER (PARTITION BY {COURSE_KEY_COLUMNS}, teacher ORDER BY week) AS stint
    FROM course_weeks
),
stints AS MATERIALIZED (
    SELECT {COURSE_KEY_COLUMNS}, teacher, stint, min(week) AS first_week, min(turn) AS first_turn, count(*) AS weeks,
        sum(observed) / sum(weight) AS lift
    FROM numbered_weeks WHERE teacher IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
)
SELECT {COURSE_KEY_COLUMNS}, b.first_week, a.teacher AS instructor_before, b.teacher AS instructor_after,
    a.weeks AS weeks_before, b.weeks AS weeks_after, a.lift AS lift_before, b.lift AS lift_after
FROM stints a JOIN stints b USING ({COURSE_KEY_COLUMNS}) WHERE b.first_turn = a.first_turn + a.weeks
"""
