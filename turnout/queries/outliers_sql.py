"""DuckDB SQL for the rare-class queries."""

from turnout.queries.cleaning_sql import IS_COUNTED, MODELLED_CTE, build_nominations_cte
from turnout.queries.features_sql import FEATURES_CTE

HISTORY_CTE = f"{FEATURES_CTE}, history AS MATERIALIZED (SELECT * FROM featured WHERE {IS_COUNTED}), {build_nominations_cte('history')}"

CLASS_FREQUENCIES = (
    f"WITH {HISTORY_CTE} SELECT *, running_share > 0.95 AS in_tail FROM names"
)

PEER_BANDS = f"WITH {HISTORY_CTE} SELECT * FROM bands"

TAIL_NOMINATIONS = f"WITH {HISTORY_CTE} SELECT * EXCLUDE (running_share) FROM nominations WHERE running_share > 0.95"

TAIL_VOTES = f"""
WITH {MODELLED_CTE} SELECT class_name, sessions, votes, votes >= 3 AS removed FROM votes WHERE running_share > 0.95
"""

CUTOFF_SWEEP = f"""
WITH {MODELLED_CTE},
settings(cutoff_percent, min_votes) AS (
    VALUES (90, 2), (90, 3), (90, 4), (95, 2), (95, 3), (95, 4), (99, 2), (99, 3), (99, 4)
)
SELECT cutoff_percent, min_votes, count(class_name) AS tail_classes,
    count(*) FILTER (votes >= min_votes) AS removed_classes,
    CAST(coalesce(sum(sessions) FILTER (votes >= min_votes), 0) AS BIGINT) AS removed_sessions
FROM settings LEFT JOIN votes ON running_share > cutoff_percent / 100
GROUP BY ALL
"""
