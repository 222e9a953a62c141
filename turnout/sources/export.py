"""Export the report as JSON documents for consumers that load it into a document store."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout import files
from turnout.functions.numbers import finite_or_null
from turnout.schemas import DOUBLE, REPORT_MEASURES, STORED_REPORT, build_schema

EXPORT_FILE_PATTERN = re.compile(r"week-(.*)-[0-9]{5,}\.json")

# Maps the field names that downstream consumers expect to report columns.
COMMON_FIELDS = {
    "_id": "report_id",
    "type": "report_type",
    "BelongToBranchId": "branch_id",
    "BranchName": "branch_name",
    "Month": "report_month",
    "Week": "week_key",
    "Avg Attendance": "median_attendance",
    "MAR": "mar",
    "MAR_5Percent": "mar_p05",
    "MAR_95Percent": "mar_p95",
    "MAR_range": "mar_range",
    "Num Class": "num_classes",
    "Total Attendance": "total_attendance",
}
KEY_FIELDS = {
    "HourWeekGrp": "slot",
    "ClassName": "class_name",
    "ClassType": "class_type",
    "Instructor": "instructor",
}


def _json_object_sql(fields: dict[str, str], skip_nulls: bool) -> str:
    pairs = ", ".join(f"{name!r}, {column}" for name, column in fields.items())
    return f"to_json(named_struct({pairs}), map('ignoreNullFields', '{skip_nulls}'))"


def report_documents(report: DataFrame) -> DataFrame:
    """Serialize each report row as JSON, returning the columns ``week_key`` and ``value``.

    Common fields are always present; a measure is null if it is non-finite or absent from a single-fit
    report. Key fields appear only for the row types that have them. If there is no ``report_id`` column, it is
    derived from a hash of the key columns.
    """
    if "report_id" not in report.columns:
        keys = ", ".join(["report_type", "branch_id", "week_key", *KEY_FIELDS.values()])
        report = report.selectExpr("*", f"md5(to_json(struct({keys}))) AS report_id")
    finite_measures = {
        field.name: finite_or_null(field.name)
        for field in REPORT_MEASURES
        if field.dataType == DOUBLE
    }
    return (
        report.to(STORED_REPORT)
        .withColumns(finite_measures)
        .selectExpr(
            "week_key",
            f"{_json_object_sql(COMMON_FIELDS, False)} AS common",
            f"{_json_object_sql(KEY_FIELDS, True)} AS own",
        )
        .selectExpr(
            "week_key",
            "IF(own = '{}', common, concat(left(common, length(common) - 1), ',', substr(own, 2))) AS value",
        )
    )


def export_report(
    report: DataFrame, path: str, week_keys: Sequence[str] | None = None
) -> None:
    """Write the report to ``path`` as JSON Lines, overwriting the whole previous export or only ``week_keys``.

    Files have deterministic names, ``week-<key>-<number>.json``, and each is replaced atomically. Stale export
    files are truncated, and files with other names are left untouched. Rerun the export if it is interrupted.
    """
    spark = report.sparkSession
    staging_dir = f"{path}/_draft-{uuid.uuid4().hex}"
    export_df = (
        report
        if week_keys is None
        else report.filter(F.col("week_key").isin(*week_keys))
    )
    report_documents(export_df.hint("rebalance", "week_key")).write.partitionBy(
        "week_key"
    ).text(staging_dir)

    written_files = set()
    for partition_dir in files.list_names(spark, staging_dir):
        if partition_dir.startswith("week_key="):
            part_files = [
                name
                for name in files.list_names(spark, f"{staging_dir}/{partition_dir}")
                if name.startswith("part-")
            ]
            for index, part_file in enumerate(part_files):
                name = (
                    f"week-{partition_dir.removeprefix('week_key=')}-{index:05d}.json"
                )
                files.replace_atomically(
                    spark,
                    f"{staging_dir}/{partition_dir}/{part_file}",
                    f"{path}/{name}",
                )
                written_files.add(name)
    for name in set(files.list_names(spark, path)) - written_files:
        if (match := EXPORT_FILE_PATTERN.fullmatch(name)) and (
            week_keys is None or match[1] in week_keys
        ):
            files.create_text_atomically(spark, staging_dir, name, "")
            files.replace_atomically(spark, f"{staging_dir}/{name}", f"{path}/{name}")
    file_system, staging_path = files.locate(spark, staging_dir)
    file_system.delete(staging_path, True)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export into report columns, along with each raw ``document`` and its ``field_count``."""
    fields = COMMON_FIELDS | KEY_FIELDS
    document_schema = build_schema(
        **{name: STORED_REPORT[column].dataType for name, column in fields.items()}
    )
    parsed = spark.read.text(path, pathGlobFilter="week-*.json").withColumn(
        "parsed", F.from_json("value", document_schema)
    )
    columns = (f"parsed.`{name}` AS {column}" for name, column in fields.items())
    return parsed.selectExpr(
        *columns, "size(json_object_keys(value)) AS field_count", "value AS document"
    )
