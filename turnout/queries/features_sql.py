"""DuckDB SQL for the feature queries, plus expressions shared by the other SQL modules."""

START_TIME_COLUMN = "start_time_local"
WEEK_KEY = f"strftime({START_TIME_COLUMN}, '%Y%V')"
REPORT_MONTH = f"strftime(date_trunc('week', make_date(year({START_TIME_COLUMN}), 1, 7)) + to_weeks(CAST(week({START_TIME_COLUMN}) - 1 AS INT)), '%Y%m')"
HOUR_GROUP = """CASE WHEN start_hour BETWEEN 5 AND 7 THEN 'Early morning'
    WHEN start_hour BETWEEN 8 AND 11 THEN 'Morning' WHEN start_hour = 12 THEN 'Noon'
    WHEN start_hour BETWEEN 13 AND 16 THEN 'Afternoon' WHEN start_hour BETWEEN 17 AND 18 THEN 'Evening'
    WHEN start_hour BETWEEN 0 AND 23 THEN 'Night' ELSE 'null' END"""
WEEKDAY_GROUP = """CASE WHEN weekday_name IN ('Monday', 'Tuesday', 'Wednesday') THEN 'M-W'
    WHEN weekday_name IN ('Thursday', 'Friday', 'Saturday', 'Sunday') THEN weekday_name ELSE 'null' END"""

FEATURES_CTE = f"""featured AS (
    SELECT *,
        strftime({START_TIME_COLUMN}, '%Y%m%d') AS date_key,
        strftime({START_TIME_COLUMN}, '%Y%m') AS model_month,
        {WEEK_KEY} AS week_key,
        {REPORT_MONTH} AS report_month,
        {HOUR_GROUP} AS hour_group,
        {WEEKDAY_GROUP} AS weekday_group,
        CASE WHEN 'null' IN (hour_group, weekday_group) THEN 'noMatch'
             WHEN weekday_group IN ('Saturday', 'Sunday') THEN weekday_group
             ELSE 'Weekday ' || replace(hour_group, ' morning', ' Morning') END AS slot,
        branch_id || '_' || classroom AS room
    FROM class_sessions
)"""
IS_BUSINESS_DAY = f"isodow({START_TIME_COLUMN}) <= 5 AND CAST({START_TIME_COLUMN} AS DATE) NOT IN (SELECT holiday_date FROM holiday_calendar)"

CALENDAR_KEYS = f"WITH {FEATURES_CTE} SELECT session_id, date_key, model_month, week_key, report_month FROM featured"

WEEK_KEY_CONFLICTS = f"""
WITH {FEATURES_CTE}
SELECT date_key, week_key, report_month,
    strftime({START_TIME_COLUMN}, '%G%V') AS iso_week_key,
    strftime(date_trunc('week', {START_TIME_COLUMN}), '%Y%m') AS iso_report_month,
    count(*) AS sessions
FROM featured
WHERE week_key != iso_week_key OR report_month != iso_report_month
GROUP BY ALL
"""

BUSINESS_DAYS = f"""
WITH marked AS (SELECT session_id, head_count, {IS_BUSINESS_DAY} AS is_business_day FROM class_sessions)
SELECT session_id, is_business_day, coalesce(NOT is_business_day AND head_count = 0, false) AS closed_day_zero
FROM marked
"""

TIME_SLOTS = f"WITH {FEATURES_CTE} SELECT session_id, hour_group, weekday_group, slot, room FROM featured"

WEEKDAY_LABELS = """
SELECT session_id, weekday_name,
    CASE weekday_name WHEN 'Monday' THEN '0_Mon' WHEN 'Tuesday' THEN '1_Tue' WHEN 'Wednesday' THEN '2_Wed'
        WHEN 'Thursday' THEN '3_Thu' WHEN 'Friday' THEN '4_Fri' WHEN 'Saturday' THEN '5_Sat'
        WHEN 'Sunday' THEN '6_Sun' END AS weekday_label
FROM class_sessions
"""

ENTRY_DATES = """
SELECT session_id, entered_on,
    CASE WHEN regexp_full_match(entered_on, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND entered_on NOT LIKE '%-0000'
        THEN CAST(try_strptime(entered_on, '%m-%d-%Y') AS DATE) END AS entered_date
FROM class_sessions
"""

IMPUTED_NUMBERS = """
WITH known AS (
    SELECT session_id, CAST(start_hour AS DOUBLE) AS hours,
        CASE WHEN isfinite(head_count) THEN head_count END AS heads,
        (epoch_us(end_time_local) - epoch_us(start_time_local)) / 60e6 AS minutes
    FROM class_sessions
)
SELECT session_id,
    coalesce(hours, (SELECT median(hours) FROM known)) AS start_hour,
    coalesce(heads, (SELECT median(heads) FROM known)) AS head_count,
    coalesce(minutes, (SELECT median(minutes) FROM known)) AS duration_minutes,
    CAST(hours IS NULL AS INT) + CAST(heads IS NULL AS INT) + CAST(minutes IS NULL AS INT) AS missing_values
FROM known
"""
