import json

import pytest

from tests.building import (
    collect_by_key,
    make_schedule_rows,
    update,
    write_dataset,
    write_rows,
)
from turnout import cli
from turnout.schemas import DOCUMENT_LINES, SCHEDULE, SESSION_UPDATES
from turnout.sources.export import read_export
from turnout.sources.schedule import quarantine_table, schedule_table
from turnout.streaming.preparation import read_prepared
from turnout.streaming.scoring import score_table
from turnout.streaming.volume import WeeklyTotals

CONTROL_TABLE_ARGS = (
    "--catalog @/class_catalog.parquet --rules @/cleaning_rules.parquet"
)
SCHEDULE_ARGS = "--schedule @/class_sessions.parquet"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that replaces @ in each command with the test data directory."""
    write_dataset(
        tmp_path,
        class_sessions=make_schedule_rows(2),
        session_updates=[update(1, 0, "0216-1-Yoga", canceled=True)],
    )
    return lambda command: cli.main(command.replace("@", str(tmp_path)).split())


def test_pipeline_from_updates_to_exported_documents(spark, tmp_path, run):
    assert (
        run(
            f"merge-updates {SCHEDULE_ARGS} --updates @/session_updates.parquet --table @/merged"
        )
        == 0
    )
    assert run("compact --table @/merged") == 0
    assert run("validate --schedule @/merged --output @/faults") == 0
    assert (
        run("adopt-report --stored @/stored_report.parquet --report @/out/report") == 0
    )
    job_args = f"--schedule @/merged {CONTROL_TABLE_ARGS} --output @/out --resamples 5"
    assert run(f"report --run-date 20250216 --mode week {job_args}") == 0
    assert run(f"catch-up --run-dates 20250215 20250216 {job_args}") == 0
    assert run(f"refresh-weeks --run-date 20250216 --week-keys 202401 {job_args}") == 0
    assert run("export --report @/out/report --output @/export") == 0
    assert run("export --report @/mistyped --output @/export") == 1

    documents = [
        json.loads(row.document)
        for row in read_export(spark, f"{tmp_path}/export").collect()
    ]
    assert len({document["_id"] for document in documents}) == len(documents)
    assert (
        sum(
            document["Num Class"]
            for document in documents
            if document["type"] == "class"
        )
        == 41
    )


def test_restore_schedule_then_unify_spellings_and_find_clashes(spark, tmp_path, run):
    commands = [
        f"load-history {SCHEDULE_ARGS} --updates @/session_updates.parquet --history @/history",
        "restore-schedule --history @/history --as-of 2025-02-16T23:59 --table @/then",
        "unify-spellings --schedule @/then --catalog @/class_catalog.parquet --output @/spellings --table @/unified",
        "find-clashes --schedule @/unified --output @/clashes",
        "restore-schedule --history @/mistyped --as-of 2025-02-16 --table @/then",
    ]
    assert [run(command) for command in commands] == [0, 0, 0, 0, 1]
    assert (
        list(
            collect_by_key(
                schedule_table(spark, f"{tmp_path}/unified").read(), "canceled"
            ).values()
        )
        == [None] * 84
    )


def test_streaming_commands(spark, tmp_path, run):
    write_rows(
        tmp_path / "lines" / "1.parquet",
        [{"line_no": 1, "line_text": '{"_id": "a"}'}],
        DOCUMENT_LINES,
    )
    write_rows(tmp_path / "updates" / "1.parquet", [update(7, 0, "b")], SESSION_UPDATES)
    write_rows(tmp_path / "sessions" / "1.parquet", make_schedule_rows(1), SCHEDULE)
    commands = [
        "load-documents --lines @/schedule_documents.parquet --table @/table --quarantine @/bad",
        "stream-documents --arrivals @/lines --progress @/p1 --table @/table --quarantine @/bad",
        "stream-updates --arrivals @/updates --progress @/p2 --table @/table",
        f"stream-prepare --arrivals @/sessions --progress @/p3 {CONTROL_TABLE_ARGS} --output @/prepared",
        f"stream-volume --arrivals @/updates --progress @/p4 {SCHEDULE_ARGS} --output @/volume",
        f"fit --run-date 20250216 {SCHEDULE_ARGS} {CONTROL_TABLE_ARGS} --output @/model",
        "stream-scores --arrivals @/updates --progress @/p5 --model @/model --output @/scores",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    assert collect_by_key(
        schedule_table(spark, f"{tmp_path}/table").read(), "update_id"
    ) == {"a": None, "b": 7}
    assert read_prepared(spark, f"{tmp_path}/prepared").count() == 42
    assert (
        WeeklyTotals(spark, f"{tmp_path}/volume")
        .read()
        .selectExpr("sum(num_classes)")
        .first()[0]
        == 85
    )
    assert collect_by_key(score_table(spark, f"{tmp_path}/scores").read(), "basis") == {
        "b": "cell"
    }


def test_runs_query_by_name(spark, tmp_path, run):
    assert (
        run("query --name features.add_weekday_label --data @ --output @/answer") == 0
    )
    assert spark.read.parquet(f"{tmp_path}/answer").count() == 84


def test_invalid_settings_log_error_and_exit_with_status_1(run, caplog):
    assert (
        run(
            f"report --run-date 2025-02-16 --mode full {SCHEDULE_ARGS} {CONTROL_TABLE_ARGS} --output @/out"
        )
        == 1
    )
    assert run("query --name features.nothing --data @ --output @/answer") == 1
    assert "yyyyMMdd" in caplog.text and "no query features.nothing" in caplog.text


def test_raw_export_lines_are_numbered_in_arrival_order(spark, tmp_path, run):
    (tmp_path / "raw").mkdir()
    # The truncated line is synthetic test data.
    exports = {
        "z": '{"_id": "a", "HeadCount": 1}\n{"_id": "b"}\n{"_id": "b", "HeadCount": 2}\n{"_i',
        "a": '{"_id": "a"}',
    }
    for name, text in exports.items():
        (tmp_path / "raw" / name).write_text(text)
        assert (
            run(
                "stream-documents --format json --arrivals @/raw --progress @/p --table @/t --quarantine @/bad"
            )
            == 0
        )
    assert collect_by_key(
        schedule_table(spark, f"{tmp_path}/t").read(), "head_count"
    ) == {"a": None, "b": 2}
    assert quarantine_table(spark, f"{tmp_path}/bad").read().collect() == [(4, '{"_i')]


def test_report_without_resampling_is_published_and_exported_as_plain_json(
    spark, tmp_path, run
):
    job_args = f"{SCHEDULE_ARGS} {CONTROL_TABLE_ARGS} --output @/out --documents @/readers --resamples 0"
    assert run(f"report --run-date 20250216 --mode full {job_args}") == 0
    published_rows = spark.read.json(f"{tmp_path}/readers").collect()
    assert run("export --report @/out/report --output @/readers") == 0
    assert (
        run("export --report @/out/report --output @/readers --only-weeks 202507") == 0
    )
    assert sorted(spark.read.json(f"{tmp_path}/readers").collect(), key=str) == sorted(
        published_rows, key=str
    )
    assert (
        sum(
            row["Num Class"]
            for row in published_rows
            if row.type == "class" and row.MAR_5Percent is None
        )
        == 84
    )
