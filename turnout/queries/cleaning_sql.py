"""The cleaning queries in DuckDB SQL. Patterns use DuckDB's regex syntax, a subset of Java's."""

from turnout.queries.features_sql import IS_BUSINESS_DAY, FEATURES_CTE

WINDOW_END = "TIMESTAMP '2025-02-16 23:59:59'"
IN_WINDOW = f"start_time_local > TIMESTAMP '2024-11-10 23:59:59' AND end_time_local < {WINDOW_END}"
IS_LIVE = "canceled IS NOT TRUE AND deleted IS NOT TRUE AND sub_for IS NULL"
IS_COUNTED = f"{IS_LIVE} AND isfinite(head_count)"
SESSION_COLUMNS = """branch_id, classroom, class_name, class_type, instructor, head_count,
    model_month, week_key, report_month, hour_group, weekday_group, slot, room"""

RULE_MATCHES_CTE = """rules AS MATERIALIZED (
    SELECT rule_id, rule_key,
        CASE category WHEN 'classname' THEN 'class_name' WHEN 'classtype' THEN 'class_type'
            WHEN 'description' THEN 'class_description' WHEN 'instructor' THEN 'instructor'
            WHEN 'classroom' THEN 'classroom' END AS target_column,
        CASE WHEN target_column IS NULL THEN 'unknown_category'
             WHEN rule_key != '' AND try(regexp_matches('', rule_key)) IS NOT NULL THEN 'ok'
             ELSE 'bad_pattern' END AS status
    FROM cleaning_rules
),
matches AS MATERIALIZED (
    SELECT session_id, rule_id
    FROM class_sessions
        UNPIVOT (content FOR target_column IN (class_name, class_type, class_description, instructor, classroom))
    JOIN rules USING (target_column)
    WHERE status = 'ok' AND try(regexp_matches(lower(content), rule_key))
)"""

PREPARED_CTE = f"""{FEATURES_CTE}, {RULE_MATCHES_CTE},
tested AS (
    SELECT *,
        CASE WHEN head_count = 0 AND NOT ({IS_BUSINESS_DAY}) THEN 'closed_day'
             WHEN class_name IN (SELECT class_name FROM class_catalog WHERE NOT cal_performance) THEN 'catalog'
             WHEN isfinite(head_count) IS NOT TRUE THEN 'head_count'
             WHEN session_id IN (SELECT session_id FROM matches) THEN 'keyword' END AS failed_if_live
    FROM featured
),
judged AS MATERIALIZED (SELECT *, CASE WHEN {IS_LIVE} THEN failed_if_live ELSE 'live' END AS failed FROM tested),
prepared AS MATERIALIZED (SELECT session_id, {SESSION_COLUMNS} FROM judged WHERE failed IS NULL AND {IN_WINDOW})"""


def build_nominations_cte(sessions_table: str) -> str:
    """Build the outlier vote CTEs up to ``nominations`` for every class name in ``sessions_table``."""
    return f"""names AS MATERIALIZED (
    SELECT lower(class_name) AS name_lower, count(*) AS sessions,
        count(*) / (SELECT count(*) FROM {sessions_table}) AS share,
        sum(count(*)) OVER (ORDER BY count(*) DESC, lower(class_name)) / (SELECT count(*) FROM {sessions_table})
            AS running_share
    FROM {sessions_table} WHERE class_name IS NOT NULL GROUP BY lower(class_name)
),
peers AS MATERIALIZED (
    SELECT dimension, peer_value, class_name, head_count
    FROM {sessions_table} UNPIVOT (peer_value FOR dimension IN (classroom, class_type, instructor, slot))
),
bands AS (
    SELECT dimension, peer_value, count(*) AS sessions,
        quantile_cont(head_count, 0.1) AS band_low, quantile_cont(head_count, 0.9) AS band_high
    FROM peers GROUP BY ALL
),
medians AS (
    SELECT dimension, peer_value, class_name, count(*) AS sessions, median(head_count) AS median_head_count
    FROM peers GROUP BY ALL
),
nominations AS (
    SELECT medians.*, band_low, band_high,
        round(median_head_count, 9) <= round(band_low, 9) OR round(median_head_count, 9) >= round(band_high, 9)
            AS nominated,
        running_share
    FROM medians JOIN bands USING (dimension, peer_value) JOIN names ON name_lower = lower(class_name)
)"""


MODELLED_CTE = f"""{PREPARED_CTE}, {build_nominations_cte("prepared")},
votes AS MATERIALIZED (
    SELECT class_name, running_share, CAST(sum(sessions) FILTER (dimension = 'slot') AS BIGINT) AS sessions,
        CAST(count(DISTINCT dimension) FILTER (nominated) AS INT) AS votes
    FROM nominations GROUP BY ALL
),
removed AS (SELECT class_name FROM votes WHERE running_share > 0.95 AND votes >= 3),
modelled AS MATERIALIZED (
    SELECT * FROM prepared ANTI JOIN removed USING (class_name) WHERE room IS NOT NULL AND head_count >= 0
)"""

SCHEDULE_VALIDATION_ERRORS = """
WITH tested AS (
    SELECT session_id, branch_id,
        start_time_local IS NULL OR end_time_local IS NULL AS missing_time,
        end_time_local <= start_time_local AS bad_duration,
        start_time_local IS NOT NULL AND start_hour IS DISTINCT FROM hour(start_time_local) AS hour_mismatch,
        start_time_local IS NOT NULL AND weekday_name IS DISTINCT FROM dayname(start_time_local) AS weekday_mismatch,
        branch_id IS NULL OR classroom IS NULL AS missing_room,
        class_name IS NULL OR class_type IS NULL OR instructor IS NULL AS missing_name,
        head_count < 0 OR isinf(head_count) OR head_count != floor(head_count) AS bad_head_count,
        EXISTS (
            SELECT 1 FROM class_sessions AS other
            WHERE other.session_id < own.session_id AND other.branch_id = own.branch_id
                AND other.classroom = own.classroom AND other.class_name = own.class_name
                AND other.instructor = own.instructor AND other.start_time_local = own.start_time_local
        ) AS double_entry
    FROM class_sessions AS own
)
SELECT session_id, problem, branch_id
FROM tested UNPIVOT (found FOR problem IN (COLUMNS(* EXCLUDE (session_id, branch_id))))
WHERE found
"""

LIVE_SESSIONS = f"""
SELECT session_id, branch_id, start_time_local, end_time_local, class_name, instructor,
    CASE WHEN NOT isnan(head_count) THEN head_count END AS head_count
FROM class_sessions WHERE {IN_WINDOW} AND {IS_LIVE}
"""

EXCLUDED_CLASSES = """
SELECT class_name,
    count(*) FILTER (NOT cal_performance) AS false_entries,
    count(*) FILTER (cal_performance) AS true_entries,
    (SELECT count(*) FROM class_sessions WHERE class_sessions.class_name = class_catalog.class_name) AS sessions
FROM class_catalog WHERE class_name IS NOT NULL GROUP BY class_name HAVING false_entries > 0
"""

UNMATCHED_SESSIONS = f"""
WITH {RULE_MATCHES_CTE}
SELECT session_id, class_name, instructor, classroom, class_type
FROM class_sessions ANTI JOIN matches USING (session_id)
"""

RULE_IMPACT = f"""
WITH {RULE_MATCHES_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY session_id) AS rules_matching FROM matches)
SELECT rule_id, target_column, status,
    count(session_id) AS matched, count(*) FILTER (rules_matching = 1) AS matched_alone
FROM rules LEFT JOIN counted USING (rule_id) GROUP BY ALL
"""

PREPARED_SESSIONS = f"WITH {PREPARED_CTE} SELECT * FROM prepared"

MODEL_SESSIONS = f"WITH {MODELLED_CTE} SELECT * FROM modelled"

CLEANING_FUNNEL = f"""
WITH {MODELLED_CTE},
outcomes AS (
    SELECT branch_id,
        CASE WHEN ({IN_WINDOW}) IS NOT TRUE THEN 'window'
             WHEN failed IS NOT NULL THEN failed
             WHEN class_name IN (SELECT class_name FROM removed) THEN 'rare_class'
             WHEN room IS NULL OR head_count < 0 THEN 'unscorable'
             ELSE 'modelled' END AS outcome
    FROM judged
)
SELECT branch_id, outcome, count(*) AS sessions, count(*) / sum(count(*)) OVER (PARTITION BY branch_id) AS share
FROM outcomes GROUP BY branch_id, outcome
"""
