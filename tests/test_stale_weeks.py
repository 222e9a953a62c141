from datetime import datetime

import pytest

from tests.building import (
    collect_by_key,
    make_dataframe,
    make_report_row,
    session,
    update,
)
from turnout.operators.volume import find_changed_weeks
from turnout.plans.ingest import merge_session_updates
from turnout.schemas import REPORT, SESSION_UPDATES
from turnout.sources.report_store import ReportStore
from turnout.sources.snapshots import SnapshotTable
from turnout.sources.upserts import UpsertTable


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrame passed to each SnapshotTable.stage call."""
    original_stage = SnapshotTable.stage
    staged_dfs = []

    def stage_spy(table, df, split_by=None):
        staged_dfs.append(df)
        return original_stage(table, df, split_by)

    monkeypatch.setattr(SnapshotTable, "stage", stage_spy)
    return staged_dfs


def test_find_changed_weeks_joins_only_updated_sessions(spark, monkeypatch):
    schedule_df = make_dataframe(
        spark,
        [
            *(session(str(i)) for i in range(400)),
            session("same", datetime(2025, 2, 11)),
        ],
    )
    updates = [
        update(1, 0, "7", start=datetime(2025, 2, 4)),
        update(2, 0, "same", start=datetime(2025, 2, 11)),
    ]
    original_join = type(schedule_df).join
    join_input_counts = []

    def join_spy(df, other, keys, how):
        if keys == "session_id":
            join_input_counts.append(df.count())
        return original_join(df, other, keys, how)

    monkeypatch.setattr(type(schedule_df), "join", join_spy)
    assert find_changed_weeks(
        schedule_df, make_dataframe(spark, updates, SESSION_UPDATES)
    ) == ["202503", "202506"]
    assert join_input_counts == [2]


def test_initial_merge_writes_once_and_shuffles_only_updated_sessions(
    spark, tmp_path, monkeypatch, written, capsys
):
    original_newest = UpsertTable.newest
    dedup_input_counts = []
    monkeypatch.setattr(
        UpsertTable,
        "newest",
        lambda table, df: dedup_input_counts.append(df.count())
        or original_newest(table, df),
    )
    initial_df = make_dataframe(spark, [session(str(i)) for i in range(400)])
    updates = [
        update(2, 5, "7"),
        update(2, 5, "7"),
        update(3, 1, "7"),
        update(4, 0, "new"),
        update(5, 0, None),
    ]
    merged_table = merge_session_updates(
        initial_df, make_dataframe(spark, updates, SESSION_UPDATES), str(tmp_path)
    )
    assert len(written) == 1 and dedup_input_counts == [6]
    written[0].explain()
    assert "REPARTITION" not in capsys.readouterr().out
    assert merged_table.read().count() == 402
    assert collect_by_key(merged_table.read(), "update_id") == dict.fromkeys(
        map(str, range(400))
    ) | {"7": 2, "new": 4, None: 5}


def test_subsequent_merge_repartitions_large_schedule(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("turnout.scale.workspace.MAX_TASK_ROWS", 100)
    initial_df = make_dataframe(spark, [session(str(i)) for i in range(399)])
    partition_counts = []
    for i in (7, 8):
        updates_df = make_dataframe(spark, [update(i, 0, str(i))], SESSION_UPDATES)
        merged_table = merge_session_updates(initial_df, updates_df, str(tmp_path))
        partition_counts.append(len(merged_table.storage.snapshot().parts))
    assert partition_counts == [1, 4] and merged_table.read().count() == 399
    assert collect_by_key(merged_table.read(), "update_id") == dict.fromkeys(
        map(str, range(399))
    ) | {"7": 7, "8": 8}


def test_replaced_weeks_are_written_without_shuffle(spark, tmp_path, written, capsys):
    weeks = ["202506", "202507"]
    store = ReportStore(spark, str(tmp_path))
    report_df = make_dataframe(
        spark, [make_report_row("", "class", week) for week in weeks * 3], REPORT
    )
    store.write_report_weeks(report_df, weeks, "20250216")
    written[0].explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted(row.week_key for row in store.read().collect()) == sorted(weeks * 3)
