"""Audit changes made to head counts after their initial entry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def head_count_edits(history: DataFrame) -> DataFrame:
    """Summarize the number, direction and size of head count edits per branch and instructor.

    Ratings depend on head counts that staff can edit, so consistently upward edits warrant review. An edit replaces
    one finite count with another and is attributed to the new version's instructor. ``raised`` and ``lowered`` count
    edits, ``net_change`` sums the changes, and ``largest_raise`` is null if there were no increases.
    """
    versions = history.filter("abs(head_count) < double('inf')")
    previous = versions.selectExpr(
        "session_id", "version + 1 AS version", "head_count AS replaced", "valid_to"
    )
    edits = versions.filter("version > 1").join(
        previous.filter("valid_to IS NOT NULL"), ["session_id", "version"]
    )
    changes = edits.selectExpr(
        "branch_id", "instructor", "session_id", "head_count - replaced AS change"
    )
    return (
        changes.filter("change != 0")
        .groupBy("branch_id", "instructor")
        .agg(
            F.expr("count(DISTINCT session_id) AS sessions"),
            F.expr("count_if(change > 0) AS raised"),
            F.expr("count_if(change < 0) AS lowered"),
            F.expr("sum(change) AS net_change"),
            F.expr("max(IF(change > 0, change, NULL)) AS largest_raise"),
        )
    )
