"""Builders for small test inputs. All names and figures are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnout import schemas
from turnout.operators.cleaning import ControlTables
from turnout.queries.folder import TABLE_SCHEMAS

SAMPLE_TUESDAY = datetime(2025, 1, 14, 9)


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = schemas.SCHEDULE
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def table(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema string and tuples."""
    struct_type = StructType.fromDDL(schema)
    return make_dataframe(
        spark,
        (dict(zip(struct_type.names, row, strict=True)) for row in rows),
        struct_type,
    )


def session(
    session_id: str, start: datetime | None = SAMPLE_TUESDAY, **overrides: object
) -> dict:
    """Build a session row from valid defaults and ``overrides``."""
    return {
        "session_id": session_id,
        "start_time_local": start,
        "end_time_local": start and start + timedelta(hours=1),
        "start_hour": start and start.hour,
        "weekday_name": start and start.strftime("%A"),
        "branch_id": 1,
        "classroom": "Studio",
        "class_name": "Yoga",
        "class_type": "Calm",
        "instructor": "Ada",
        "head_count": 10.0,
    } | overrides


def update(update_id: int, minute: int, session_id: str, **overrides: object) -> dict:
    """Build a session update saved ``minute`` minutes after midnight on a fixed date."""
    saved_at = datetime(2025, 2, 17) + timedelta(minutes=minute)
    return session(session_id, **overrides) | {
        "update_id": update_id,
        "saved_at": saved_at,
    }


def make_report_row(
    report_id: str, report_type: str, week_key: str, **overrides: object
) -> dict:
    keys = {
        "report_id": report_id,
        "report_type": report_type,
        "week_key": week_key,
        "report_month": "202501",
    }
    return (
        keys
        | {"branch_id": 1, "branch_name": "1", "mar": 1.0, "num_classes": 1}
        | overrides
    )


def controls(
    spark: SparkSession,
    catalog: Iterable[tuple[str | None, bool | None]] = (),
    rules: Iterable[tuple[str | None, str | None]] = (),
    holidays: Iterable[date] = (),
) -> ControlTables:
    rule_rows = ((f"rule{i:03d}", *rule) for i, rule in enumerate(rules))
    return ControlTables(
        table(spark, "class_name string, cal_performance boolean", *catalog),
        table(spark, "rule_id string, category string, rule_key string", *rule_rows),
        table(spark, "holiday_date date", *((day,) for day in holidays)),
    )


def collect_by_key(df: DataFrame, *columns: str, key: str = "session_id") -> dict:
    """Collect a dict from each key to its column value, or tuple of values. Fail on duplicate keys."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def ids(df: DataFrame) -> list[str]:
    return sorted(row.session_id for row in df.select("session_id").collect())


def chain(size: int = 600, seed: int = 0) -> pd.DataFrame:
    """Generate skewed model input: a third of the sessions share one cell; some rooms are used once or unattended."""
    rng = np.random.default_rng(seed)

    def sample(*values: object) -> np.ndarray:
        return rng.choice(np.array(values, dtype=object), size)

    week = rng.integers(1, 7, size)
    sessions = pd.DataFrame(
        {
            "session_id": [f"s{i:05d}" for i in range(size)],
            "branch_id": rng.integers(1, 4, size),
            "classroom": sample("Studio", "Pool", "Süd|1"),
            "class_name": sample("Yoga", "yoga", "Spin", "Box", "Row", None),
            "class_type": sample("Calm", "Calm", "Hard", None),
            "instructor": sample("Ada", "Bo", "Cy", "", None),
            "model_month": np.array(["202411", "202412", "202501"])[(week - 1) // 2],
            "week_key": [f"2025{week_number:02d}" for week_number in week],
            "report_month": "202501",
            "hour_group": sample("Morning", "Evening", "null"),
            "weekday_group": sample("M-W", "Sunday"),
            "slot": sample("Weekday Morning", "Sunday"),
        }
    )
    hot_cell = {
        "branch_id": 1,
        "classroom": "Studio",
        "hour_group": "Evening",
        "weekday_group": "M-W",
    }
    sessions.loc[: size // 3, list(hot_cell)] = list(hot_cell.values())
    sessions.loc[size - 6 :, ["branch_id", "classroom"]] = [
        [2, "Roof"],
        [3, "Yard"],
        [3, "Yard"],
        *[[2, "Cellar"]] * 3,
    ]
    sessions["room"] = sessions.branch_id.astype(str) + "_" + sessions.classroom
    mean = (4 + 3 * sessions.branch_id) * np.array([1, 0.7, 1.4])[(week - 1) // 2]
    sessions["head_count"] = rng.poisson(
        mean * np.where(sessions.class_name == "Spin", 2, 1)
    ) + sample(0.0, 0.0, 0.5)
    sessions["head_count"] = sessions.head_count.where(
        sessions.classroom != "Cellar", 0
    ).astype(float)
    return sessions[schemas.PREPARED.names]


def modelled(spark: SparkSession, sessions: pd.DataFrame) -> DataFrame:
    return make_dataframe(spark, sessions.to_dict("records"), schemas.PREPARED)


def make_schedule_rows(weeks: int = 6, popular: float = 1.0) -> list[dict]:
    """Generate a raw schedule ending on Sunday 16 February 2025, with Spin's mean attendance scaled by ``popular``."""
    rng = np.random.default_rng(1)
    days = (
        datetime(2025, 2, 16, 9) - timedelta(days=offset) for offset in range(7 * weeks)
    )
    return [
        session(
            f"{day:%m%d}-{branch}-{name}",
            day,
            branch_id=branch,
            class_name=name,
            instructor=str(rng.choice(["Ada", "Bo", "Cy"])),
            head_count=float(rng.poisson(20 * (popular if name == "Spin" else 1))),
        )
        for day in days
        for branch in (1, 2)
        for name in ("Yoga", "Spin", "Box")
    ]


def write_rows(path: Path, rows: Iterable[Mapping], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_dataset(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to ``folder`` as Parquet. Tables that are not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, ()), schema)
    return str(folder)
