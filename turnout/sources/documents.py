"""Parse and profile schedule documents: JSON lines exported from a schemaless store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from turnout.functions.dates import parse_local_time
from turnout.scale.workspace import checkpoint
from turnout.schemas import DOUBLE, BOOLEAN, INT, TIMESTAMP_NTZ, LONG, SESSION_DOCUMENT
from turnout.sources import tagged_json
from turnout.sources.store_notation import unwrap, parse_wrapped_timestamp

# Maps each schedule document field to its session column.
DOCUMENT_FIELDS = {
    "_id": "session_id",
    "StartTimeLocal": "start_time_local",
    "EndTimeLocal": "end_time_local",
    "StartHour": "start_hour",
    "Weekday": "weekday_name",
    "BelongToBranchId": "branch_id",
    "Classroom": "classroom",
    "ClassName": "class_name",
    "ClassType": "class_type",
    "Instructor": "instructor",
    "ClassDescription": "class_description",
    "HeadCount": "head_count",
    "Canceled": "canceled",
    "Deleted": "deleted",
    "SubFor": "sub_for",
}

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _add_parsed_document(lines: DataFrame, object_type: str) -> DataFrame:
    """Add ``document``: the tagged line parsed as ``object_type`` if it is exactly one JSON object, otherwise null.

    Spark's parser ignores trailing content after the first value. To detect it, the line is parsed as the
    first element of an array and accepted only if followed directly by a sentinel derived from the line's hash.
    """
    tagged = lines.withColumns(
        {
            "_text": F.expr(tagged_json.tag("line_text")),
            "_marker": F.expr("string(xxhash64(line_text))"),
        }
    )
    json_array = F.expr("""concat('[', _text, ',{"#_id":"', _marker, '"}]')""")
    parsed = F.from_json(json_array, f"array<{object_type}>", STRICT_JSON)
    # The explode prevents the optimizer from inlining from_json into every column and filter that uses it.
    items = tagged.withColumn("_items", F.explode(F.array(parsed)))
    is_single_object = "size(_items) = 2 AND get(_items, 1).`#_id` = _marker"
    return items.selectExpr(
        *lines.columns, f"IF({is_single_object}, get(_items, 0), NULL) AS document"
    )


def _scalar_sql(column: str, kind: DataType) -> str:
    """Build SQL that decodes a tagged value as a boolean or string."""
    if kind == BOOLEAN:
        return tagged_json.as_boolean(column)
    return (
        tagged_json.as_string(column)
        if column == "session_id"
        else tagged_json.as_text(column)
    )


def _cast_column(column: str, kind: DataType) -> Column:
    if kind == TIMESTAMP_NTZ:
        return parse_local_time(column)
    if kind == DOUBLE:
        return F.expr(tagged_json.text_to_double(column))
    return F.expr(
        tagged_json.text_to_integer(column, kind.simpleString())
        if kind in (INT, LONG)
        else column
    )


def parse_documents(lines: DataFrame, store_notation: bool = False) -> DataFrame:
    """Parse each line into ``line_no`` and typed session columns, keeping ``line_text`` for invalid lines.

    A line is valid if it is a single JSON object with a string ``_id``; otherwise ``session_id`` is null.
    A value that cannot be cast to its column's type becomes null without affecting other columns. With
    ``store_notation``, IDs, numbers and timestamps may also use the document store's type wrappers.
    """
    fields_ddl = ", ".join(f"`#{field}`: string" for field in DOCUMENT_FIELDS)
    field_paths = {
        column: f"document.`#{field}`" for field, column in DOCUMENT_FIELDS.items()
    }
    tagged = _add_parsed_document(lines, f"struct<{fields_ddl}>").withColumns(
        {
            column: F.expr(unwrap(path) if store_notation else path)
            for column, path in field_paths.items()
        }
    )
    scalars = tagged.withColumns(
        {
            field.name: F.expr(_scalar_sql(field.name, field.dataType))
            for field in SESSION_DOCUMENT
        }
    )
    casts = {
        field.name: _cast_column(field.name, field.dataType)
        for field in SESSION_DOCUMENT
    }
    if store_notation:
        timestamp_cols = (
            field.name for field in SESSION_DOCUMENT if field.dataType == TIMESTAMP_NTZ
        )
        casts |= {
            name: F.coalesce(casts[name], parse_wrapped_timestamp(field_paths[name]))
            for name in timestamp_cols
        }
    invalid_line_sql = "IF(session_id IS NULL, line_text, NULL) AS line_text"
    return scalars.withColumns(casts).selectExpr(
        "line_no", *SESSION_DOCUMENT.names, invalid_line_sql
    )


def split_valid_and_invalid_lines(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into valid sessions and invalid lines, both with their ``line_no``."""
    valid_df = parsed_df.filter("session_id IS NOT NULL").drop("line_text")
    return valid_df, parsed_df.filter("session_id IS NULL").select(
        "line_no", "line_text"
    )


def document_field_profile(lines: DataFrame) -> DataFrame:
    """Count ``documents`` by top-level field and JSON type, along with their ``share`` of all JSON objects."""
    objects = _add_parsed_document(lines, "map<string, string>").filter(
        "document IS NOT NULL"
    )
    deduplicated_fields = """IF(size(array_distinct(names)) = size(names), fields,
        filter(fields, (field, place) -> array_position(reverse(names), field.key) = size(names) - place))"""
    json_type = tagged_json.json_type("field.value")
    counts = checkpoint(
        objects.selectExpr(
            "map_keys(document) AS names", "map_entries(document) AS fields"
        )
        .selectExpr(f"posexplode_outer({deduplicated_fields}) AS (place, field)")
        .groupBy(
            F.expr("substr(field.key, 2) AS field_name"),
            F.expr(f"{json_type} AS json_type"),
        )
        .agg(
            F.expr("count(*) AS documents"),
            F.expr("count_if(coalesce(place, 0) = 0) AS objects_begun"),
        )
    )
    total_objects = counts.selectExpr("sum(objects_begun)").scalar()
    return counts.filter("field_name IS NOT NULL").select(
        "field_name",
        "json_type",
        "documents",
        (F.col("documents") / total_objects).alias("share"),
    )
