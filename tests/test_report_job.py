from dataclasses import replace
from datetime import datetime
from unittest.mock import Mock

import pytest

from tests.building import (
    make_dataframe,
    make_report_row,
    session,
    make_schedule_rows,
    update,
    write_dataset,
)
from tests.comparing import assert_same_rows
from turnout.errors import NoSessionsError, SettingsError
from turnout.plans import modelling, report_job
from turnout.plans.modelling import attendance_report
from turnout.plans.report_job import PublishMode, catch_up, run_report
from turnout.queries.folder import DataFolder
from turnout.schemas import REPORT
from turnout.settings import Resampling, RunSettings, RunWindow, WeekMode
from turnout.sources.export import export_report, read_export
from turnout.sources.report_store import ReportStore

SETTINGS = RunSettings(RunWindow("20250216", weeks=5), resampling=Resampling(10))
STALE_ROWS = [
    make_report_row("", "class", week, branch_id=99)
    for week in ("202430", "202430", "202506", "202507")
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    gala = session("gala", class_name="Gala", head_count=500.0)
    rules = [{"rule_id": "typo", "category": "colour", "rule_key": "red"}]
    data_dir = tmp_path_factory.mktemp("data")
    return DataFolder(
        spark,
        write_dataset(
            data_dir,
            class_sessions=[*make_schedule_rows(popular=3), gala],
            cleaning_rules=rules,
        ),
    )


def setup_stale_report(data):
    locations = data.locations()
    locations.report_store(data.spark, SETTINGS).write_report_full(
        make_dataframe(data.spark, STALE_ROWS, REPORT)
    )
    return locations


@pytest.fixture(scope="module")
def rebuilt(spark, data):
    locations = setup_stale_report(data)
    return locations, run_report(spark, locations, SETTINGS)


def test_full_rebuild_overwrites_report_and_records_run_metadata(spark, rebuilt):
    locations, report_df = rebuilt
    assert report_df.filter("branch_id = 99 OR class_name = 'Gala'").isEmpty()
    sessions_by_type = dict(
        report_df.groupBy("report_type").sum("num_classes").collect()
    )
    assert sessions_by_type == dict.fromkeys(
        ["classDetail", "instructor", "class"], 210
    )

    run_record = locations.run_record(spark, "20250216")
    metadata = run_record.snapshot().notes
    assert (metadata["modelled_sessions"], metadata["refit_decision"]["refit"]) == (
        210,
        True,
    )
    findings = {row[:2] for row in run_record.read().collect()}
    assert findings >= {
        ("ignored_rule", "typo"),
        ("removed_class", "Gala"),
        ("high_class", "Spin"),
    }


def test_refit_removes_popular_class_bias_from_scores(rebuilt):
    assert (
        abs(rebuilt[1].filter("class_name = 'Spin'").selectExpr("avg(mar)").first()[0])
        < 2
    )


def test_weekly_refresh_overwrites_only_target_week_and_matches_full_rebuild(
    spark, data, rebuilt
):
    refreshed_df = run_report(
        spark, setup_stale_report(data), SETTINGS, PublishMode.WEEK
    )
    assert_same_rows(
        refreshed_df,
        rebuilt[1]
        .filter("week_key = '202507'")
        .union(make_dataframe(spark, STALE_ROWS[:3], REPORT)),
    )


def test_large_table_code_paths_produce_same_report(spark, data, rebuilt, as_if_huge):
    assert_same_rows(
        attendance_report(data.schedule(), data.controls(), SETTINGS), rebuilt[1]
    )


def test_unbiased_classes_skip_refit_and_iso_week_spans_year_boundary(spark, tmp_path):
    data = DataFolder(
        spark, write_dataset(tmp_path, class_sessions=make_schedule_rows(8))
    )
    locations = replace(data.locations(), holidays=None)
    report_df = run_report(
        spark,
        locations,
        RunSettings(RunWindow("20250216", 7), WeekMode.ISO, resampling=None),
    )
    weekly_df = (
        report_df.filter("report_type = 'class'")
        .groupBy("week_key", "refitted")
        .sum("num_classes")
    )
    assert sorted(map(tuple, weekly_df.collect())) == [
        (f"20250{week}", False, 42) for week in range(1, 8)
    ]


@pytest.mark.parametrize(
    ("run_date", "mode", "error"),
    [
        ("20200105", PublishMode.FULL, NoSessionsError),
        ("20241230", PublishMode.WEEK, SettingsError),
    ],
)
def test_rejected_run_leaves_report_unchanged(spark, data, run_date, mode, error):
    locations = setup_stale_report(data)
    with pytest.raises(error):
        run_report(
            spark, locations, replace(SETTINGS, window=RunWindow(run_date)), mode
        )
    assert_same_rows(
        locations.report_store(spark, SETTINGS).read(),
        make_dataframe(spark, STALE_ROWS, REPORT),
    )


def test_backfill_resumes_after_interruption(spark, data, rebuilt, monkeypatch):
    locations = setup_stale_report(data)
    run_dates = ["20250216", "20250215", "20250209"]
    original_write = ReportStore.write_report_weeks

    def fail_on_last_week(store, report, week_keys, run_date):
        if week_keys == ["202507"]:
            raise InterruptedError
        original_write(store, report, week_keys, run_date)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ReportStore, "write_report_weeks", fail_on_last_week)
        catch_up(spark, locations, SETTINGS, run_dates)
    partial_df = locations.report_store(spark, SETTINGS).read()
    assert sorted(
        row.week_key for row in partial_df.filter("branch_id = 99").collect()
    ) == ["202430", "202430", "202507"]

    final_df = catch_up(spark, locations, SETTINGS, run_dates)
    assert_same_rows(
        final_df,
        partial_df.filter("week_key != '202507'").union(
            rebuilt[1].filter("week_key = '202507'")
        ),
    )
    assert locations.run_record(spark, "20250209").snapshot().version == 1

    monkeypatch.setattr(report_job, "select_model_input", pytest.fail)
    assert_same_rows(catch_up(spark, locations, SETTINGS, run_dates), final_df)


def test_restart_completes_export_of_published_week(spark, data, rebuilt, tmp_path):
    locations = replace(setup_stale_report(data), documents=str(tmp_path))
    export_report(make_dataframe(spark, STALE_ROWS, REPORT), locations.documents)
    store = locations.report_store(spark, SETTINGS)
    store.write_report_weeks(rebuilt[1], ["202507"], "20250216")
    report_df = catch_up(spark, locations, SETTINGS, ["20250216"])
    assert_same_rows(
        read_export(spark, locations.documents).select(*REPORT.names), report_df
    )

    store.write_report_full(rebuilt[1])
    assert_same_rows(
        store.deliver(), read_export(spark, locations.documents).select(*REPORT.names)
    )


def test_report_handles_hundreds_of_mistyped_months(spark, tmp_path):
    start_times = (datetime(2030 + i // 12, 1 + i % 12, 1, 9) for i in range(500))
    misdated_sessions = [
        session(f"stray{start:%Y%m}", start, end_time_local=datetime(2025, 2, 1))
        for start in start_times
    ]
    data = DataFolder(
        spark,
        write_dataset(
            tmp_path, class_sessions=[*make_schedule_rows(5), *misdated_sessions]
        ),
    )
    report_df = attendance_report(
        data.schedule(), data.controls(), replace(SETTINGS, resampling=Resampling(20))
    )
    assert (
        report_df.filter("report_type = 'class' AND abs(mar) < 20")
        .selectExpr("sum(num_classes)")
        .first()[0]
        == 710
    )


@pytest.mark.parametrize(("weeks", "cleanings"), [(1, 2), (4, 1)])
def test_overlapping_windows_are_cleaned_once(data, monkeypatch, weeks, cleanings):
    windows = [RunWindow("20250206", weeks), RunWindow("20250216", weeks)]
    prepare_spy = Mock(wraps=modelling.prepare_sessions)
    monkeypatch.setattr(modelling, "prepare_sessions", prepare_spy)
    cleaned_dfs = modelling.prepare_windows(
        data.schedule(), data.controls(), SETTINGS, windows
    )
    assert prepare_spy.call_count == cleanings
    for window, sessions_df in zip(windows, cleaned_dfs, strict=True):
        assert_same_rows(sessions_df, data.prepared(replace(SETTINGS, window=window)))
