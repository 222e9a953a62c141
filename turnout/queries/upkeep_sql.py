"""DuckDB SQL queries for schedule version history, name spelling variants and booking conflicts."""

from turnout.schemas import SCHEDULE

SCHEDULE_COLUMNS_SQL = ", ".join(SCHEDULE.names)
CHANGED_COLUMNS_SQL = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER own, '{name}', NULL)"
    for name in SCHEDULE.names
)

VERSION_HISTORY = f"""
SELECT {SCHEDULE_COLUMNS_SQL}, CAST(row_number() OVER own AS INTEGER) AS version, update_id, saved_at AS valid_from,
    lead(saved_at) OVER own AS valid_to,
    if(row_number() OVER own > 1, concat_ws(',', {CHANGED_COLUMNS_SQL}), NULL) AS changed_columns
FROM (SELECT * FROM class_sessions UNION ALL BY NAME SELECT DISTINCT * FROM session_updates)
WINDOW own AS (PARTITION BY session_id ORDER BY saved_at NULLS FIRST, update_id)
"""

HEAD_COUNT_EDITS = f"""
WITH edits AS (
    SELECT *, head_count - lag(head_count) OVER (PARTITION BY session_id ORDER BY version) AS change
    FROM ({VERSION_HISTORY})
)
SELECT branch_id, instructor, count(DISTINCT session_id) AS sessions, count(*) FILTER (change > 0) AS raised,
    count(*) FILTER (change < 0) AS lowered, sum(change) AS net_change, max(change) FILTER (change > 0) AS largest_raise
FROM edits WHERE isfinite(change) AND change <> 0 GROUP BY ALL
"""

NORMALIZED_NAME_EXPR = r"trim(regexp_replace(nfc_normalize(lower(spelling)), '[\t-\r\x85\pZ]+', ' ', 'g'), ' ')"

NAME_SPELLINGS = f"""
WITH counted AS (
    SELECT field, spelling, {NORMALIZED_NAME_EXPR} AS name, count(*) AS sessions
    FROM class_sessions UNPIVOT (spelling FOR field IN (class_name, class_type, instructor, classroom)) GROUP BY ALL
),
bars AS (SELECT class_name AS spelling, {NORMALIZED_NAME_EXPR} AS name FROM class_catalog WHERE NOT cal_performance)
SELECT field, spelling, sessions, count(*) OVER (PARTITION BY field, name) AS spellings,
    first(spelling) OVER (PARTITION BY field, name ORDER BY sessions DESC, spelling) AS canonical,
    CASE WHEN field <> 'class_name' THEN NULL
        WHEN spelling IN (SELECT spelling FROM bars) THEN 'exact'
        WHEN name IN (SELECT name FROM bars) THEN 'variant' END AS barred
FROM counted
"""

SCHEDULE_CLASHES = """
WITH uses AS MATERIALIZED (
    SELECT session_id, resource, branch_id, resource_name,
        epoch_us(start_time_local) AS first, epoch_us(end_time_local) AS last
    FROM class_sessions UNPIVOT (resource_name FOR resource IN (classroom, instructor))
    WHERE canceled IS NOT TRUE AND deleted IS NOT TRUE AND branch_id IS NOT NULL AND end_time_local > start_time_local
),
pairs AS (
    SELECT a.session_id, resource, greatest(a.first, b.first) AS since, least(a.last, b.last) AS till
    FROM uses a JOIN uses b USING (resource, branch_id, resource_name)
    WHERE a.session_id <> b.session_id AND a.first < b.last AND b.first < a.last
),
covered AS (
    SELECT *, greatest(0, till - greatest(since, max(till) OVER earlier)) AS added FROM pairs
    WINDOW earlier AS (
        PARTITION BY session_id, resource ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
opened AS (
    SELECT *, if(first < max(last) OVER earlier, NULL, first) AS opens FROM uses
    WINDOW earlier AS (
        PARTITION BY resource, branch_id, resource_name ORDER BY first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
chained AS (
    SELECT *, max(opens) OVER (PARTITION BY resource, branch_id, resource_name ORDER BY first) AS chain FROM opened
),
named AS (
    SELECT *, min(session_id) OVER (PARTITION BY resource, branch_id, resource_name, chain) AS clash_group FROM chained
)
SELECT session_id, resource, branch_id, resource_name, count(*) AS clashes, sum(added) / 6e7 AS shared_minutes,
    clash_group
FROM named JOIN covered USING (session_id, resource) GROUP BY ALL
"""
