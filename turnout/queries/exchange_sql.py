"""The document and update queries in DuckDB SQL. DuckDB's JSON parser also accepts unquoted NaN and trailing commas."""

JSON_OBJECTS_CTE = """objects AS MATERIALIZED (
    SELECT line_no, CAST(line_text AS JSON) AS doc FROM schedule_documents WHERE try(json_type(line_text)) = 'OBJECT'
)"""


def _timestamp_field_sql(field: str) -> str:
    return f"try_strptime(doc ->> '{field}', '%Y-%m-%dT%H:%M:%S')"


def _integer_field_sql(field: str, kind: str) -> str:
    return f"CASE WHEN TRY_CAST(doc ->> '{field}' AS DOUBLE) % 1 = 0 THEN TRY_CAST(doc ->> '{field}' AS {kind}) END"


def _boolean_field_sql(field: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{field}') = 'BOOLEAN' THEN CAST(doc ->> '{field}' AS BOOLEAN) END"


INGESTED_SESSIONS = f"""
WITH {JSON_OBJECTS_CTE}
SELECT doc ->> '_id' AS session_id,
    {_timestamp_field_sql("StartTimeLocal")} AS start_time_local,
    {_timestamp_field_sql("EndTimeLocal")} AS end_time_local,
    {_integer_field_sql("StartHour", "INT")} AS start_hour,
    doc ->> 'Weekday' AS weekday_name,
    {_integer_field_sql("BelongToBranchId", "BIGINT")} AS branch_id,
    doc ->> 'Classroom' AS classroom,
    doc ->> 'ClassName' AS class_name,
    doc ->> 'ClassType' AS class_type,
    doc ->> 'Instructor' AS instructor,
    doc ->> 'ClassDescription' AS class_description,
    nullif(TRY_CAST(doc ->> 'HeadCount' AS DOUBLE), CAST('NaN' AS DOUBLE)) AS head_count,
    {_boolean_field_sql("Canceled")} AS canceled,
    {_boolean_field_sql("Deleted")} AS deleted,
    doc ->> 'SubFor' AS sub_for,
    line_no
FROM objects WHERE json_type(doc, '$._id') = 'VARCHAR'
QUALIFY line_no = max(line_no) OVER (PARTITION BY doc ->> '_id')
"""

TYPED_SESSIONS = f"SELECT * EXCLUDE (line_no) FROM ({INGESTED_SESSIONS})"

FIELD_PROFILE = f"""
WITH {JSON_OBJECTS_CTE},
fields AS (
    SELECT line_no, field.key AS field_name, arg_max(field.type, field.id) AS kind
    FROM objects, json_each(doc) AS field GROUP BY ALL
)
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_type,
    count(*) AS documents,
    count(*) / (SELECT count(*) FROM objects) AS share
FROM fields GROUP BY 1, 2
"""

MERGED_SCHEDULE = """
SELECT * EXCLUDE (saved_at)
FROM (SELECT * FROM class_sessions UNION ALL BY NAME SELECT * FROM session_updates)
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY saved_at DESC NULLS LAST, update_id DESC) = 1
"""
