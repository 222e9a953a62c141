import itertools
import json
import math

import pytest
from pyspark.errors import PySparkException

from tests.building import (
    collect_by_key,
    make_dataframe,
    make_report_row,
    session,
    table,
    update,
    write_rows,
)
from turnout import schemas
from turnout.errors import ConcurrentWriteError, MissingTableError, SchemaError
from turnout.plans.ingest import merge_session_updates, get_or_create_schedule
from turnout.scale.joins import split_by_bloom_filter
from turnout.sources.report_store import ReportStore
from turnout.sources.schedule import to_versioned_sessions, schedule_table
from turnout.sources.snapshots import SnapshotTable
from turnout.sources.tables import read_table
from turnout.sources.upserts import COMPACTION_RATIO, UpsertTable

NUMBERS_SCHEMA = schemas.build_schema(n=schemas.LONG)


def test_read_rejects_missing_columns_and_type_mismatches(spark, tmp_path):
    path = write_rows(
        tmp_path / "rules.parquet",
        [],
        schemas.build_schema(rule_id=schemas.LONG, category=schemas.STRING),
    )
    with pytest.raises(
        SchemaError, match="rule_id is bigint, not string; column rule_key is missing"
    ):
        read_table(spark, path, schemas.CLEANING_RULES)


def test_read_widens_numeric_types_and_drops_extra_columns(spark, tmp_path):
    file_schema = schemas.build_schema(extra=schemas.STRING, n=schemas.INT)
    path = write_rows(tmp_path / "n.parquet", [{"n": 3, "extra": "x"}], file_schema)
    assert read_table(
        spark, path, schemas.build_schema(n=schemas.DOUBLE)
    ).collect() == [(3.0,)]


def test_missing_json_fields_are_null(spark, tmp_path):
    (tmp_path / "catalog.json").write_text(json.dumps({"class_name": "Yoga"}))
    assert read_table(spark, str(tmp_path), schemas.CATALOG, "json").collect() == [
        ("Yoga", None)
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path), NUMBERS_SCHEMA)
    snapshot_table.replace(table(spark, "n long", (1,)))
    with pytest.raises(PySparkException):
        snapshot_table.replace(
            spark.range(8, numPartitions=8).selectExpr(
                "IF(id = 7, raise_error('lost'), id) AS n"
            )
        )
    assert snapshot_table.read().collect() == [(1,)]


def test_reads_are_snapshot_isolated_and_superseded_paths_are_listed_as_unused(
    spark, tmp_path
):
    snapshot_table = SnapshotTable(spark, str(tmp_path), NUMBERS_SCHEMA)
    assert snapshot_table.read().collect() == []
    snapshot_table.replace(table(spark, "n long", (1,)))
    previous_df, (previous_dir,) = (
        snapshot_table.read(),
        snapshot_table.snapshot().parts.values(),
    )
    snapshot_table.replace(table(spark, "n long", (2,)))
    assert (previous_df.collect(), snapshot_table.read().collect()) == ([(1,)], [(2,)])
    assert snapshot_table.unused_paths() == [
        f"{tmp_path}/commits/000000001.json",
        f"{tmp_path}/{previous_dir}",
    ]


def test_commit_on_stale_snapshot_raises_concurrent_write_error(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path), NUMBERS_SCHEMA)
    base_snapshot = snapshot_table.snapshot()
    snapshot_table.replace(table(spark, "n long", (1,)))
    with pytest.raises(ConcurrentWriteError):
        snapshot_table.commit(base_snapshot, {}, {})
    assert snapshot_table.read().collect() == [(1,)]


def test_week_overwrite_is_idempotent_and_preserves_other_weeks(spark, tmp_path):
    def make_report(*weeks_and_scores):
        return make_dataframe(
            spark,
            [
                make_report_row("", "class", week, mar=mar)
                for week, mar in weeks_and_scores
            ],
            schemas.REPORT,
        )

    def read_stored_scores():
        return sorted(map(tuple, store.read().select("week_key", "mar").collect()))

    store = ReportStore(spark, str(tmp_path))
    other_weeks = [("", 1.0), ("2025/[6]*", 1.0), ("202506", 1.0), ("202506", 1.0)]
    store.write_report_full(make_report(*other_weeks, ("202507", 1.0)))
    for _ in range(2):
        store.write_report_weeks(
            make_report(("202507", 2.0), ("202506", 2.0)), ["202507"], "20250216"
        )
        assert read_stored_scores() == [*other_weeks, ("202507", 2.0)]
    store.write_report_weeks(make_report(), ["202507"], "20250216")
    assert (read_stored_scores(), store.run_date_by_week()) == (
        other_weeks,
        {"202507": "20250216"},
    )

    with pytest.raises(SchemaError):
        ReportStore(spark, str(tmp_path), schemas.SINGLE_FIT_REPORT).read()
    store.write_report_full(make_report(("202508", 3.0)))
    assert (read_stored_scores(), store.run_date_by_week()) == ([("202508", 3.0)], {})


def test_compaction_does_not_create_missing_table(spark, tmp_path):
    with pytest.raises(MissingTableError):
        schedule_table(spark, str(tmp_path)).compact()


BATCHES = [
    [update(5, 10, "a", head_count=None), update(6, 0, "new")],
    [update(9, 5, "a", head_count=99.0), update(1, 7, "b", head_count=1.0)],
    [update(2, 7, "b", head_count=math.inf, deleted=True)] * 2,
]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_merge_is_order_independent_and_idempotent_across_compaction(
    spark, tmp_path, monkeypatch, order
):
    monkeypatch.setattr("turnout.scale.workspace.MIN_TASK_ROWS", 2)
    initial_df = make_dataframe(
        spark, [session("a"), session("b"), session("untouched")]
    )
    for step, batch_index in enumerate([*order, *order[:2]]):
        merged_table = merge_session_updates(
            initial_df,
            make_dataframe(spark, BATCHES[batch_index], schemas.SESSION_UPDATES),
            str(tmp_path),
        )
        if step == 0:
            merged_table.compact()
    expected = {
        "a": (None, 5),
        "b": (math.inf, 2),
        "new": (10, 6),
        "untouched": (10, None),
    }
    assert collect_by_key(merged_table.read(), "head_count", "update_id") == expected
    assert len(merged_table.storage.snapshot().parts) <= 3


def test_upsert_rewrites_only_affected_partitions_and_reads_do_not_shuffle(
    spark, tmp_path, as_if_huge, monkeypatch
):
    monkeypatch.setattr("turnout.scale.workspace.MAX_TASK_ROWS", 100)
    initial_df = make_dataframe(spark, [session(str(i)) for i in range(400)])
    partitions_before = (
        get_or_create_schedule(initial_df, str(tmp_path)).storage.snapshot().parts
    )
    merged_table = merge_session_updates(
        initial_df,
        make_dataframe(spark, [update(1, 0, "7")], schemas.SESSION_UPDATES),
        str(tmp_path),
    )
    assert (
        len(partitions_before) == 4
        and len(
            partitions_before.items() & merged_table.storage.snapshot().parts.items()
        )
        == 3
    )
    assert (
        "Exchange"
        not in merged_table.read()._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_by_key(merged_table.read(), "update_id") == dict.fromkeys(
        map(str, range(400))
    ) | {"7": 1}


def test_streaming_upserts_write_delta_layers_that_are_merged_by_size_and_compacted(
    spark, tmp_path
):
    storage = SnapshotTable(
        spark,
        str(tmp_path),
        schemas.build_schema(id=schemas.LONG, version=schemas.LONG),
    )
    upsert_table, expected, layer_counts = (
        UpsertTable(storage, ("id",), ("version",)),
        dict.fromkeys(range(1_000), 5),
        [],
    )
    upsert_table.replace(spark.range(1_000).selectExpr("id", "5L AS version"))
    for start, end, version in [
        (950, 1_050, 7),
        (990, 1_000, 6),
        (0, 2, 1),
        (1, 4, 9),
        (900, 1_100, 6),
        (0, 1, 8),
    ]:
        upsert_table.upsert(
            spark.range(start, end).selectExpr("id", f"{version}L AS version"),
            COMPACTION_RATIO,
        )
        expected |= {
            key: max(version, expected.get(key, 0)) for key in range(start, end)
        }
        assert collect_by_key(upsert_table.read(), "version", key="id") == expected
        layer_counts.append(len(storage.snapshot().parts))
    assert layer_counts == [2, 3, 4, 3, 1, 2] and storage.snapshot().notes[
        "layer_rows"
    ] == {"0": 1_100, "0+": 1}
    upsert_table.compact()
    assert (
        list(storage.snapshot().parts) == ["0"]
        and collect_by_key(upsert_table.read(), "version", key="id") == expected
    )


def test_filter_does_not_return_version_superseded_by_uncompacted_update(
    spark, tmp_path
):
    schedule = get_or_create_schedule(
        make_dataframe(spark, [session(str(i)) for i in range(20)]), str(tmp_path)
    )
    schedule.upsert(
        to_versioned_sessions(
            make_dataframe(
                spark, [update(1, 0, "7", branch_id=2)], schemas.SESSION_UPDATES
            )
        ),
        COMPACTION_RATIO,
    )
    assert list(schedule.storage.snapshot().parts) == ["0", "0+"]
    assert schedule.read().filter("branch_id = 1").count() == 19


def test_bounded_bloom_filter_excludes_most_rows_from_shuffle(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr("turnout.scale.joins.FILTER_WORDS", 64)
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(10_000), spark.range(0, 10_000, 100), ["id"]
    )
    assert {*range(0, 10_000, 100)} <= {row.id for row in candidates_df.collect()}
    assert 9_800 < unmatched_df.count() == 10_000 - candidates_df.count()
    assert (
        "Exchange hashpartitioning(id"
        not in unmatched_df._jdf.queryExecution().executedPlan().toString()
    )


def test_append_compacts_to_limit_partition_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("turnout.sources.snapshots.MERGED_PARTS", 2)
    snapshot_table = SnapshotTable(spark, str(tmp_path), NUMBERS_SCHEMA)
    partition_counts = []
    for i in range(5):
        snapshot_table.append(table(spark, "n long", (i,)))
        partition_counts.append(len(snapshot_table.snapshot().parts))
    assert partition_counts == [1, 1, 2, 1, 2] and sorted(
        snapshot_table.read().collect()
    ) == [(i,) for i in range(5)]


def test_small_upsert_shuffles_only_keys_in_batch_or_delta_layers(
    spark, tmp_path, monkeypatch
):
    storage = SnapshotTable(
        spark,
        str(tmp_path),
        schemas.build_schema(id=schemas.LONG, version=schemas.LONG),
    )
    upsert_table = UpsertTable(storage, ("id",), ("version",))
    initial_df = spark.range(1_000).selectExpr("id", "5L AS version")
    upsert_table.replace(initial_df)
    upsert_table.upsert(
        table(spark, "id long, version long", (1, 6), (2, 4), (None, 1)),
        COMPACTION_RATIO,
    )
    original_repartition = type(initial_df).repartitionById
    shuffled_dfs = []
    monkeypatch.setattr(
        type(initial_df),
        "repartitionById",
        lambda df, *args: shuffled_dfs.append(df) or original_repartition(df, *args),
    )
    upsert_table.upsert(
        table(spark, "id long, version long", (3, 7), (4, 3), (2_000, 1), (None, 2))
    )
    assert [df.count() for df in shuffled_dfs] == [11]
    assert list(storage.snapshot().parts) == ["0"]
    expected = dict.fromkeys(range(1_000), 5) | {1: 6, 3: 7, 2_000: 1, None: 2}
    assert collect_by_key(upsert_table.read(), "version", key="id") == expected
