"""Test version history, spelling normalization and schedule clashes on hand-computed cases and large-table code paths."""

import math
import random
from datetime import datetime, timedelta

import pytest

from tests.building import (
    collect_by_key,
    make_dataframe,
    session,
    table,
    update,
    write_dataset,
)
from tests.comparing import assert_same_rows, run_sql
from turnout.operators.clashes import schedule_clashes
from turnout.operators.edits import head_count_edits
from turnout.plans.ingest import load_history, unify_spellings
from turnout.queries.upkeep_sql import SCHEDULE_CLASHES, VERSION_HISTORY
from turnout.schemas import SESSION_UPDATES
from turnout.sources.inputs import Source


def test_history_orders_late_arriving_versions_and_supports_point_in_time_reads(
    spark, tmp_path
):
    initial_df = make_dataframe(spark, [session("a"), session("still")])
    late_update = update(3, 10, "a", head_count=12.0, instructor=None)
    first_batch = [
        update(1, 20, "a", head_count=9.0),
        update(2, 20, "a", head_count=9.0),
        update(4, 15, "new"),
    ]
    for batch in (first_batch, [late_update, late_update]):
        history = load_history(
            initial_df, make_dataframe(spark, batch, SESSION_UPDATES), str(tmp_path)
        )

    def make_timestamp(minute: int) -> datetime:
        return datetime(2025, 2, 17, 0, minute)

    versions_df = history.read().filter("session_id = 'a'")
    assert collect_by_key(
        versions_df, "update_id", "valid_to", "changed_columns", key="version"
    ) == {
        1: (None, make_timestamp(10), None),
        2: (3, make_timestamp(20), "instructor,head_count"),
        3: (1, make_timestamp(20), "instructor,head_count"),
        4: (2, None, ""),
    }
    assert collect_by_key(history.as_of(make_timestamp(10)), "update_id") == {
        "a": 3,
        "still": None,
    }
    assert collect_by_key(history.as_of(make_timestamp(20)), "update_id") == {
        "a": 2,
        "still": None,
        "new": 4,
    }
    assert set(head_count_edits(history.read()).collect()) == {
        (1, None, 1, 1, 0, 2, 2),
        (1, "Ada", 1, 0, 1, -3, None),
    }


def test_history_with_hot_key_and_out_of_order_batches_matches_reference_sql(
    spark, tmp_path, monkeypatch, as_if_huge
):
    monkeypatch.setattr("turnout.sources.version_history.STRETCH", 7)
    rng = random.Random(0)
    sessions = [session(str(i)) for i in range(900)]
    updates = [
        update(
            n,
            rng.randrange(30),
            rng.choice("000001x"),
            head_count=rng.choice([1.0, None, math.nan]),
        )
        for n in range(90)
    ]
    for batch in (updates[50:], updates[:60]):
        history = load_history(
            make_dataframe(spark, sessions),
            make_dataframe(spark, batch, SESSION_UPDATES),
            str(tmp_path / "history"),
        )
    data_dir = write_dataset(tmp_path, class_sessions=sessions, session_updates=updates)
    assert_same_rows(history.read(), run_sql(VERSION_HISTORY, data_dir))


def test_unify_spellings_maps_variants_to_canonical_names(spark, tmp_path, as_if_huge):
    names = [
        "Café Flow",
        "Café Flow",
        " CAFE\u0301 \xa0flow\u3000",
        "Cafe Flow",
        "box",
        "Box",
        "",
        "\t",
        None,
    ]
    sessions_df = make_dataframe(
        spark, [session(str(i), class_name=name) for i, name in enumerate(names)]
    )
    catalog_rows = [("CAFÉ FLOW", False), ("box", False), ("", None)]
    catalog_df = table(
        spark, "class_name string, cal_performance boolean", *catalog_rows
    )
    spellings_df = unify_spellings(
        sessions_df, catalog_df, str(tmp_path / "spellings"), str(tmp_path / "schedule")
    )
    assert collect_by_key(
        spellings_df.filter("field = 'class_name'"),
        "spellings",
        "canonical",
        "barred",
        key="spelling",
    ) == {
        "Café Flow": (2, "Café Flow", "variant"),
        names[2]: (2, "Café Flow", "variant"),
        "Cafe Flow": (1, "Cafe Flow", None),
        "box": (2, "Box", "exact"),
        "Box": (2, "Box", "variant"),
        "": (2, "", None),
        "\t": (2, "", None),
    }
    normalized_names = collect_by_key(
        Source().read_schedule(spark, str(tmp_path / "schedule")), "class_name"
    )
    assert [normalized_names[str(n)] for n in range(9)] == [
        *["Café Flow"] * 3,
        "Cafe Flow",
        "Box",
        "Box",
        "",
        "",
        None,
    ]


def test_clashes_match_pairwise_comparison_across_dst_transition(spark, as_if_huge):
    rng = random.Random(1)
    midnight = datetime(2025, 3, 9)
    start_minutes = [*[150] * 30, *(5 * rng.randrange(200) for _ in range(90))]
    minutes_by_id = {
        f"s{n}": set(range(start, start + rng.choice([5, 5, 10, 35])))
        for n, start in enumerate(start_minutes)
    }
    rows = [
        session(
            session_id,
            midnight + timedelta(minutes=min(booked_minutes)),
            end_time_local=midnight + timedelta(minutes=max(booked_minutes) + 1),
        )
        for session_id, booked_minutes in minutes_by_id.items()
    ]
    ignored_rows = [
        rows[0] | {"session_id": "off", "canceled": True},
        rows[0] | {"session_id": "far", "branch_id": 2},
    ]
    overlaps = {
        session_id: [
            o
            for o in minutes_by_id
            if o != session_id and minutes_by_id[o] & booked_minutes
        ]
        for session_id, booked_minutes in minutes_by_id.items()
    }
    groups = {session_id: session_id for session_id in minutes_by_id}
    for _ in minutes_by_id:
        groups = {
            session_id: min(
                groups[other_id] for other_id in [session_id, *overlaps[session_id]]
            )
            for session_id in minutes_by_id
        }
    expected = {
        session_id: (
            len(overlapping_ids),
            len(
                minutes_by_id[session_id]
                & set().union(*map(minutes_by_id.get, overlapping_ids))
            ),
            groups[session_id],
        )
        for session_id, overlapping_ids in overlaps.items()
        if overlapping_ids
    }
    clashes_df = schedule_clashes(
        make_dataframe(
            spark, [row | {"instructor": None} for row in rows + ignored_rows]
        )
    )
    assert collect_by_key(
        clashes_df, "clashes", "shared_minutes", "clash_group"
    ) == expected and len(expected) < len(rows)


@pytest.mark.parametrize("crowded", [False, True])
def test_clashes_match_reference_sql_and_shuffle_once_unless_skewed(
    spark, tmp_path, monkeypatch, crowded
):
    rng, rows = random.Random(2), []
    for i in range(200):
        start = datetime(2025, 3, 9) + timedelta(minutes=5 * rng.randrange(150))
        end = start + timedelta(
            minutes=rng.choice([5, 5, 10, 35]), microseconds=rng.choice([0, 0, 1])
        )
        resources = {
            "classroom": rng.choice("AAAB"),
            "instructor": rng.choice(["Ada", "Bo", "", None]),
        }
        rows.append(session(f"s{i}", start, end_time_local=end, **resources))
    if crowded:
        monkeypatch.setattr("turnout.operators.clashes.MAX_USES_TOGETHER", 100)
    clashes_df = schedule_clashes(make_dataframe(spark, rows))
    assert (
        clashes_df._jdf.queryExecution().executedPlan().toString().count("Exchange") > 1
    ) == crowded
    assert_same_rows(
        clashes_df,
        run_sql(SCHEDULE_CLASHES, write_dataset(tmp_path, class_sessions=rows)),
    )
