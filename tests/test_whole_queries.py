"""End-to-end query tests on synthetic data: delivery, reconciliation, Extended JSON and rare rooms."""

import json
import math
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest

from tests.building import (
    collect_by_key,
    make_report_row,
    session,
    make_schedule_rows,
    write_dataset,
)
from turnout.queries import exchange, resampling
from turnout.queries.folder import DEFAULT_RUN_SETTINGS
from turnout.settings import Resampling

FEW_RESAMPLES = replace(DEFAULT_RUN_SETTINGS, resampling=Resampling(5))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write two weeks of sessions and a stored report with matching, mismatched, duplicate and old rows."""
    sessions = make_schedule_rows(2)
    total = sum(
        row["head_count"]
        for row in sessions[:42]
        if (row["branch_id"], row["class_name"]) == (1, "Yoga")
    )
    matching_metrics = {
        "num_classes": 7,
        "total_attendance": total,
        "mar_p05": 90.0,
        "mar_p95": 99.0,
    }
    stored_rows = [
        make_report_row(
            "right", "class", "202507", class_name="Yoga", **matching_metrics
        ),
        make_report_row(
            "wrong", "class", "202507", class_name="Spin", total_attendance=1.0
        ),
        make_report_row(
            "wrong again", "class", "202507", class_name="Spin", total_attendance=2.0
        ),
        make_report_row("old", "class", "202442", class_name="Yoga"),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("tables"),
        class_sessions=sessions,
        stored_report=stored_rows,
    )


def test_scan_parses_extended_json_and_keeps_last_line_per_id(spark, tmp_path):
    base_doc = {
        "_id": {"$oid": "0" * 24},
        "StartTimeLocal": {"$date": {"$numberLong": "1738314000000"}},
        "BelongToBranchId": {"$numberLong": "9007199254740993"},
    }
    documents = [
        base_doc | {"HeadCount": 1},
        base_doc | {"HeadCount": {"$numberDouble": "9.5"}},
        {"HeadCount": 3},
    ]
    lines = [
        {"line_no": line_no, "line_text": json.dumps(document)}
        for line_no, document in enumerate(documents)
    ]
    loaded_df = exchange.scan_store_export(
        spark, write_dataset(tmp_path, store_export=lines)
    )
    expected = {"0" * 24: (datetime(2025, 1, 31, 9), 2**53 + 1, 9.5)}
    assert (
        collect_by_key(loaded_df, "start_time_local", "branch_id", "head_count")
        == expected
    )


def test_rare_room_weights_follow_poisson_conditioned_on_nonzero_room_total(
    spark, tmp_path
):
    sizes = {f"venue {i}": 1 + (i % 10 > 6) + (i % 10 > 8) for i in range(1_000)}
    sessions = [
        session(f"{venue}/{i}", classroom=venue)
        for venue, size in sizes.items()
        for i in range(size)
    ]
    misdated_rows = sessions[::140]
    for index, row in enumerate(misdated_rows):
        row["start_time_local"] = datetime(2030 + index // 2, 1, 8, 9)
    popups = [
        row | {"booking_id": i, "head_count": 1.0 + i % 20}
        for i, row in enumerate(sessions)
    ]
    # Rejection sampling would need far more attempts than max_tries allows.
    settings = replace(DEFAULT_RUN_SETTINGS, resampling=Resampling(100, max_tries=100))
    weights_df = resampling.bootstrap_weights_many_rare_rooms(
        spark, write_dataset(tmp_path, popup_sessions=popups), settings
    )
    weights = weights_df.toPandas().pivot(
        index="session_id", columns="iteration", values="weight"
    )

    venues = weights.index.str.split("/").str[0]
    months = np.arange(len(misdated_rows)) // 2
    assert (
        weights.shape == (len(sessions), 100) and (weights.sum() == len(sessions)).all()
    )
    assert weights.groupby(venues).sum().min().min() > 0
    assert (
        weights.loc[[row["session_id"] for row in misdated_rows]]
        .groupby(months)
        .sum()
        .min()
        .min()
        > 0
    )
    grid = np.linspace(0.01, 1, 2_000)
    rate = grid[
        np.searchsorted(
            sum(m * grid / -np.expm1(-m * grid) for m in sizes.values()), len(sessions)
        )
    ]
    for m in (1, 2, 3):
        observed_weights = weights[venues.map(sizes) == m].to_numpy()
        expected_pmf = [
            math.exp(-rate) * rate**k / (math.factorial(k) * -math.expm1(-m * rate))
            for k in (1, 2, 3)
        ]
        assert [(observed_weights == k).mean() for k in (1, 2, 3)] == pytest.approx(
            expected_pmf, abs=0.01
        )
