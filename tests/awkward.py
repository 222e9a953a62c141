"""A small synthetic dataset of edge cases."""

import math
from datetime import date, datetime
from pathlib import Path

from tests.building import (
    make_report_row,
    session,
    make_schedule_rows,
    update,
    write_dataset,
)


def write_edge_case_dataset(folder: Path) -> str:
    """Write a schedule with nulls in every non-key column, duplicates, out-of-range dates and invalid head counts."""
    columns = [column for column in session("") if column != "session_id"]
    null_rows = [session(f"no {column}", **{column: None}) for column in columns]
    invalid_counts = [
        session(f"count {n}", head_count=n)
        for n in (math.nan, math.inf, -math.inf, -1.0, -0.0, 0.5)
    ]
    edge_cases = [
        session(
            "starts after its end",
            datetime(2031, 5, 6, 9),
            end_time_local=datetime(2025, 1, 1),
        ),
        session("unattended room", classroom="Cellar", head_count=0.0),
        session(
            "blank",
            classroom="",
            class_name="",
            class_type="",
            instructor="",
            entered_on="2-29-2024",
        ),
        session("gala", class_name="Gäla 🎉", head_count=900.0),
        session("typo", head_count=220.0),
        session("stand-in", sub_for="Bo"),
        session("upcoming", datetime(2025, 3, 9, 2, 30)),
        session("upcoming in the cellar", datetime(2025, 3, 4, 9), classroom="Cellar"),
    ]
    duplicates = [
        session(f"copy {i}", class_description="Staff only" * (i % 2))
        for i in range(90)
    ]
    updates = [
        update(i, i % 3, "copy 0", **{column: None}) for i, column in enumerate(columns)
    ]
    scores = [math.nan, None, math.inf, -2.0, 1e-9, 3.0]
    report_rows = [
        make_report_row(
            f"{report_type}{i}",
            report_type,
            ("202452", "202501", "202507", "202553", "late")[i % 5],
            class_name=("Spin", "Box", None)[i % 3],
            instructor=("Ada", "Bo", "", None)[i % 4],
            mar=1.0 if i % 3 == 0 else scores[i % 6],
            mar_p95=scores[i % 7 % 6] if i % 3 else -1.0,
            num_classes=(1, 2, 3, 4, 0, None, -1)[i % 7],
        )
        for report_type in ("classDetail", "instructor", "class", "Class")
        for i in range(40)
    ]
    # Synthetic export lines, deliberately malformed.
    lines = [
        '{"_id": "a", "StartHour": "7"}',
        '{"_id": "a", "SubFor": 1}',
        '{"_id": "b", "Tags": []',
        None,
        "[]",
        "{}",
    ]
    return write_dataset(
        folder,
        class_sessions=[
            *make_schedule_rows(9, popular=3),
            *null_rows,
            *invalid_counts,
            *edge_cases,
            *duplicates,
        ],
        session_updates=[
            *updates,
            *updates,
            update(99, 0, "brand new", head_count=math.nan),
        ],
        schedule_documents=[
            {"line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines)
        ],
        class_catalog=[
            {"class_name": name, "cal_performance": False}
            for name in (None, "yoga", "yoga", "Unheld")
        ],
        cleaning_rules=[
            {"rule_id": "1", "category": "description", "rule_key": "staff"},
            {"rule_id": "2"},
        ],
        holiday_calendar=[{"holiday_date": date(2025, 1, 1)}] * 2,
        stored_report=report_rows,
    )
