from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    collect_by_key,
    controls,
    make_dataframe,
    ids,
    session,
    update,
    write_rows,
)
from tests.comparing import assert_same_rows
from turnout.model.fit import fit_poisson
from turnout.model.forecast import save_model
from turnout.operators.cleaning import prepare_sessions
from turnout.operators.features import add_calendar_keys, add_time_slots
from turnout.plans.ingest import get_or_create_schedule
from turnout.schemas import DOCUMENT_LINES, SCHEDULE, SESSION_UPDATES
from turnout.settings import RunSettings, RunWindow
from turnout.sources.schedule import quarantine_table, schedule_table
from turnout.sources.snapshots import SnapshotTable
from turnout.sources.streams import read_file_stream, replay_table
from turnout.streaming.preparation import prepare_session_stream, read_prepared
from turnout.streaming.schedule import ingest_documents, upsert_sessions
from turnout.streaming.scoring import score_table, score_updates
from turnout.streaming.volume import WeeklyTotals, track_weekly_volume


class MicroBatchSource:
    """File stream source that produces one micro-batch per deliver() call."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = folder / "inbox"
        self.schema = schema
        self.output = str(folder / "output")
        self.progress = str(folder / "progress")
        self.folder.mkdir()

    def deliver(self, *rows):
        write_rows(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            rows,
            self.schema,
        )

    def stream(self):
        return read_file_stream(
            self.spark, str(self.folder), self.schema, files_per_batch=1
        )


def run_with_commit_failure(monkeypatch, table_name, run_query):
    """Run a streaming query, injecting a failure just before it commits to the named table."""
    original_commit = SnapshotTable.commit

    def failing_commit(table, *args):
        if table.root.endswith(table_name):
            raise InterruptedError
        original_commit(table, *args)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SnapshotTable, "commit", failing_commit)
        run_query()


def test_replay_table_emits_all_rows_across_micro_batches(spark, tmp_path):
    path = write_rows(
        tmp_path / "sessions.parquet",
        [session(f"{i:02d}") for i in range(30)],
        SCHEDULE,
    )
    batches = []
    writer = replay_table(spark, path, SCHEDULE, str(tmp_path / "spare")).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.append(ids(batch_df))
    ).trigger(availableNow=True)
    writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == [f"{i:02d}" for i in range(30)]


def test_large_replay_limits_bytes_per_micro_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("turnout.sources.streams.BATCH_BYTES_PER_CORE", 1)
    for session_id in "abcde":
        write_rows(
            tmp_path / "sessions" / f"{session_id}.parquet",
            [session(session_id)],
            SCHEDULE,
        )
    batches = []
    writer = replay_table(
        spark, str(tmp_path / "sessions"), SCHEDULE, str(tmp_path / "spare")
    ).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.append(ids(batch_df))
    ).trigger(availableNow=True)
    writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert sorted(batches) == [[session_id] for session_id in "abcde"]


def test_ingest_recovers_from_failure_between_schedule_and_quarantine_writes(
    spark, tmp_path, monkeypatch
):
    source = MicroBatchSource(spark, tmp_path, DOCUMENT_LINES)
    quarantine_path = str(tmp_path / "quarantine")

    def run_query():
        ingest_documents(
            source.stream(), source.output, quarantine_path, source.progress
        ).awaitTermination()

    # The truncated JSON line is synthetic test data.
    source.deliver(
        {"line_no": 9, "line_text": '{"_id": "a", "HeadCount": 9}'},
        {"line_no": 3, "line_text": '{"_id": "'},
    )
    run_with_commit_failure(monkeypatch, "quarantine", run_query)
    source.deliver({"line_no": 1, "line_text": '{"_id": "a", "HeadCount": 1}'})
    source.deliver({"line_no": 2, "line_text": '{"_id": "b"}'})
    source.deliver(
        {"line_no": 4, "line_text": None}, {"line_no": 3, "line_text": '{"_id": "'}
    )
    run_query()
    assert collect_by_key(
        schedule_table(spark, source.output).read(), "head_count", "line_no"
    ) == {"a": (9, 9), "b": (None, 2)}
    assert collect_by_key(
        quarantine_table(spark, quarantine_path).read(), "line_text", key="line_no"
    ) == {3: '{"_id": "', 4: None}


def test_late_arriving_update_does_not_overwrite_newer_version(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path, SESSION_UPDATES)
    table = get_or_create_schedule(
        make_dataframe(spark, [session("a"), session("b")]), source.output
    )
    for batch in (
        [update(1, 30, "a")],
        [update(2, 10, "a"), update(3, 0, "c")],
        [update(1, 30, "a")],
    ):
        source.deliver(*batch)
        upsert_sessions(
            source.stream(), source.output, source.progress
        ).awaitTermination()
    assert collect_by_key(table.read(), "update_id") == {"a": 1, "b": None, "c": 3}


@pytest.mark.parametrize("job", ["schedule", "totals"])
def test_batch_updating_one_percent_of_keys_writes_only_updated_rows(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr("turnout.scale.workspace.MAX_TASK_ROWS", 500)
    source = MicroBatchSource(spark, tmp_path, SESSION_UPDATES)
    initial_df = make_dataframe(spark, [session(str(n)) for n in range(2_000)])
    totals = WeeklyTotals(spark, source.output)
    table = (
        get_or_create_schedule(initial_df, source.output)
        if job == "schedule"
        else totals.ledger
    )
    if job == "totals":
        totals.open(initial_df)
    for minute in (1, 2):
        paths_before = set(table.storage.snapshot().parts.values())
        source.deliver(
            *(
                update(n + minute, minute, str(n), head_count=10.0 + minute)
                for n in range(0, 2_000, 100)
            )
        )
        if job == "schedule":
            upsert_sessions(
                source.stream(), source.output, source.progress
            ).awaitTermination()
        else:
            track_weekly_volume(
                initial_df, source.stream(), source.output, source.progress
            ).awaitTermination()
            assert totals.read().collect() == [
                (1, "202503", 2_000, 20_000 + 20 * minute)
            ]
        assert (
            table.storage.read(
                set(table.storage.snapshot().parts.values()) - paths_before
            ).count()
            == 20
        )
        assert table.read().selectExpr("count(*)", "sum(head_count)").first() == (
            2_000,
            20_000 + 20 * minute,
        )


def test_sessions_of_any_date_are_prepared_once_across_restarts(
    spark, tmp_path, as_if_huge
):
    source = MicroBatchSource(spark, tmp_path, SCHEDULE)
    control_tables = controls(
        spark, catalog=[("Barred", False)], rules=[("instructor", "^tba$")]
    )
    batches = [
        [
            session("recent"),
            session("barred", class_name="Barred"),
            session("endless", end_time_local=None),
        ],
        [
            session("ancient", datetime(2001, 1, 2, 9)),
            session("unstaffed", instructor="TBA"),
        ],
    ]
    for batch in batches:
        source.deliver(*batch)
        prepare_session_stream(
            source.stream(), control_tables, source.output, source.progress
        ).awaitTermination()
    assert collect_by_key(read_prepared(spark, source.output), "week_key") == {
        "recent": "202503",
        "ancient": "200101",
    }

    settings = RunSettings(RunWindow("20250216"))
    expected_df = prepare_sessions(
        make_dataframe(spark, sum(batches, [])), control_tables, settings
    )
    assert_same_rows(read_prepared(spark, source.output, settings.window), expected_df)


def test_each_version_is_scored_once_despite_duplicate_delivery(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path, SESSION_UPDATES)
    model_path = str(tmp_path / "model")
    save_model(
        fit_poisson(
            add_time_slots(add_calendar_keys(make_dataframe(spark, [session("known")])))
        ),
        model_path,
    )
    first_update = update(1, 0, "a", head_count=14.0)
    batches = [
        [
            first_update,
            first_update,
            update(2, 1, "a", start_hour=20),
            update(3, 2, "a", canceled=True),
        ],
        [
            first_update,
            update(4, 3, "b", classroom="New"),
            update(5, 4, "b", head_count=-1.0),
        ],
    ]
    for batch in batches:
        source.deliver(*batch)
        score_updates(
            source.stream(), model_path, source.output, source.progress
        ).awaitTermination()
    scores = collect_by_key(
        score_table(spark, source.output).read(), "basis", "residual", key="update_id"
    )
    assert scores == {1: ("cell", 4), 2: ("room", 0), 4: ("none", None)}


def test_weekly_totals_reflect_reschedules_and_corrections_across_failures(
    spark, tmp_path, monkeypatch
):
    source = MicroBatchSource(spark, tmp_path, SESSION_UPDATES)
    initial_df = make_dataframe(
        spark,
        [session("a"), session("b", head_count=0.5), session("c", head_count=None)],
    )
    totals = WeeklyTotals(spark, source.output)
    next_week = datetime(2025, 1, 21, 9)

    def run_query():
        track_weekly_volume(
            initial_df, source.stream(), source.output, source.progress
        ).awaitTermination()
        return collect_by_key(
            totals.read(), "num_classes", "total_attendance", key="week_key"
        )

    source.deliver(
        update(1, 10, "a", start=next_week), update(2, 10, "c", head_count=1e30)
    )
    assert run_query() == {"202503": (2, 1e30), "202504": (1, 10)}

    source.deliver(
        update(3, 20, "a", canceled=True), update(4, 20, "c", head_count=3.0)
    )
    run_with_commit_failure(monkeypatch, "totals", run_query)
    assert run_query() == {"202503": (2, 3.5)}

    source.deliver(update(5, 15, "a"), update(4, 20, "c", head_count=3.0))
    run_with_commit_failure(monkeypatch, "counts", run_query)
    assert run_query() == {"202503": (2, 3.5)}

    path_before = totals.totals.snapshot().parts["202503"]
    source.deliver(update(6, 30, "a", start=next_week))
    run_with_commit_failure(monkeypatch, "ledger", run_query)
    assert run_query() == {"202503": (2, 3.5), "202504": (1, 10)}
    assert totals.totals.snapshot().parts["202503"] == path_before


def test_scoring_spreads_hot_cell_across_tasks(spark, tmp_path, as_if_huge):
    source = MicroBatchSource(spark, tmp_path, SESSION_UPDATES)
    model_path = str(tmp_path / "model")
    save_model(
        fit_poisson(
            add_time_slots(add_calendar_keys(make_dataframe(spark, [session("known")])))
        ),
        model_path,
    )
    source.deliver(*(update(i, 0, "one session") for i in range(900)))
    score_updates(
        source.stream(), model_path, source.output, source.progress
    ).awaitTermination()
    rows_per_task = [
        row[1]
        for row in score_table(spark, source.output)
        .read()
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == 900 and max(rows_per_task) < 300


def test_ingest_rejects_missing_line_number(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path, DOCUMENT_LINES)
    source.deliver({"line_text": '{"_id": "a"}'})
    with pytest.raises(StreamingQueryException, match="no line_no"):
        ingest_documents(
            source.stream(), source.output, str(tmp_path / "bad"), source.progress
        ).awaitTermination()
