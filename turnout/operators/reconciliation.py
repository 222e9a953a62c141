"""Reconcile a rebuilt report with the published report before replacing it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_KEY = (
    "report_type",
    "branch_id",
    "week_key",
    "slot",
    "class_name",
    "class_type",
    "instructor",
)
SCORES = ("mar", "mar_p05", "mar_p95")


def reconcile_reports(
    stored: DataFrame, rebuilt: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Return one row per key in either report, with the old and new measures and the change type.

    ``change`` is ``added``, ``dropped``, ``kept`` (class count and attendance match) or ``recounted``. ``shift`` is
    ``up`` or ``down`` when the two intervals do not overlap. For duplicate stored keys, ``stored_rows`` holds the
    row count and the old values come from the highest ``report_id``. NaN measures are treated as null.
    """
    nan_to_null_sql = ", ".join(
        f"nanvl({name}, NULL) AS {name}" for name in ("total_attendance", *SCORES)
    )
    measures_sql = f"struct(num_classes, {nan_to_null_sql})"
    combined = stored.selectExpr(
        *ROW_KEY, "report_id", f"{measures_sql} AS old"
    ).unionByName(
        rebuilt.selectExpr(*ROW_KEY, f"{measures_sql} AS new"), allowMissingColumns=True
    )
    paired = combined.groupBy(*ROW_KEY).agg(
        F.expr("count(old) AS stored_rows"),
        F.expr("max_by(old, report_id) AS old"),
        F.expr("max(new) AS new"),
    )
    return paired.selectExpr(
        *ROW_KEY,
        "stored_rows",
        f"""CASE WHEN stored_rows = 0 THEN 'added'
                 WHEN new IS NULL THEN 'dropped'
                 WHEN old.num_classes = new.num_classes
                      AND abs(old.total_attendance - new.total_attendance) <= {tolerance!r}D THEN 'kept'
                 ELSE 'recounted' END AS change""",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in ("num_classes", "total_attendance")
            for side in ("old", "new")
        ),
        *(
            f"{side}.{name} AS {side}_{name}"
            for side in ("old", "new")
            for name in SCORES
        ),
        f"""CASE WHEN new.mar_p05 - old.mar_p95 > {tolerance!r}D THEN 'up'
                 WHEN old.mar_p05 - new.mar_p95 > {tolerance!r}D THEN 'down' END AS shift""",
    )
