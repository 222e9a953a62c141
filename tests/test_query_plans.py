"""Test the physical plan properties that jobs rely on to scale to large tables."""

import re

import pytest

from tests.building import chain, make_dataframe, modelled, session, update
from turnout.model.design import CELL
from turnout.model.fit import fit_poisson
from turnout.operators.reports import report_overall, union_reports
from turnout.plans.ingest import merge_session_updates
from turnout.queries import cleaning, features
from turnout.queries.folder import read
from turnout.scale.ranking import get_latest_versions
from turnout.schemas import SESSION_UPDATES
from turnout.sources.documents import parse_documents, split_valid_and_invalid_lines


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_date_filters_are_pushed_down_and_text_is_lowercased_once(
    spark, small_tables, plan_of
):
    plan = plan_of(cleaning.prepare_sessions(spark, small_tables))
    assert re.search(
        r"PushedFilters: .*GreaterThan\(start_time_local.*LessThan\(end_time_local.*IsNull\(sub_for",
        plan,
    )
    assert plan.count("lower(class_description") == 1
    assert not re.search("NestedLoop|Cartesian|Python|SortMergeJoin", plan)


def test_descriptions_are_read_once_and_not_shuffled_for_a_large_catalogue(
    spark, small_tables, plan_of, as_if_huge
):
    plan = plan_of(cleaning.prepare_sessions(spark, small_tables))
    assert "SortMergeJoin" in plan
    assert len(re.findall("ReadSchema: .*class_description", plan)) == 1
    assert not re.search(r"\) Exchange\nInput .*(class_description|_lowered)", plan)


def test_features_prune_columns_and_avoid_shuffles(spark, small_tables, plan_of):
    plan = plan_of(features.add_calendar_keys(spark, small_tables))
    assert (
        "ReadSchema: struct<session_id:string,start_time_local:timestamp_ntz>" in plan
    )
    assert "Exchange" not in plan


def test_documents_are_parsed_once(spark, small_tables, plan_of):
    valid_df, _ = split_valid_and_invalid_lines(
        parse_documents(read(spark, small_tables, "schedule_documents"))
    )
    assert plan_of(valid_df).count("from_json") == 1


def test_older_versions_are_dropped_before_the_shuffle(spark, small_tables, plan_of):
    latest_df = get_latest_versions(
        read(spark, small_tables, "session_updates"),
        ["session_id"],
        ["saved_at", "update_id"],
    )
    assert "row_number(), 1, Partial" in plan_of(latest_df)


def test_filters_on_merged_schedule_are_pushed_down_to_base_scan(
    spark, tmp_path, plan_of
):
    updates = make_dataframe(spark, [update(1, 0, "a")], SESSION_UPDATES)
    table = merge_session_updates(
        make_dataframe(spark, [session("a")]), updates, str(tmp_path)
    )
    base_path = next(iter(table.storage.snapshot().parts.values()))
    plan = plan_of(table.read().filter("branch_id = 7"))
    assert re.search(rf"{base_path}\]\nPushedFilters: .*EqualTo\(branch_id,7\)", plan)


def test_report_shuffles_one_vector_per_cell_regardless_of_month_count(
    spark, monkeypatch
):
    sessions_pdf, shuffled_dfs = chain(), []
    sessions = modelled(spark, sessions_pdf)
    fit = fit_poisson(sessions)
    original_repartition = type(sessions).repartitionById
    monkeypatch.setattr(
        type(sessions),
        "repartitionById",
        lambda df, *args: shuffled_dfs.append(df) or original_repartition(df, *args),
    )
    union_reports(sessions, fit)
    vector_counts = [
        df.count() for df in shuffled_dfs if "binary" in dict(df.dtypes).values()
    ]
    assert vector_counts == [sessions_pdf.groupby(list(CELL)).ngroups]


def test_report_with_only_large_groups_avoids_second_python_worker_pool(
    spark, monkeypatch
):
    monkeypatch.setattr("turnout.operators.summaries.MAX_SESSIONS_TOGETHER", 0)
    sessions_pdf = chain()
    sessions = modelled(spark, sessions_pdf)
    weekly_rdd = report_overall(sessions, fit_poisson(sessions)).rdd
    assert b"PythonRDD" not in weekly_rdd.toDebugString()
    assert {
        row.week_key: row.num_classes for row in weekly_rdd.collect()
    } == sessions_pdf.week_key.value_counts().to_dict()
