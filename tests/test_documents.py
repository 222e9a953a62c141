import json
import math
from datetime import datetime

import pytest

from tests.building import collect_by_key, make_dataframe, make_report_row, table
from turnout.plans.ingest import load_documents
from turnout.schemas import STORED_REPORT
from turnout.sources.documents import (
    DOCUMENT_FIELDS,
    document_field_profile,
    parse_documents,
)
from turnout.sources.export import export_report, read_export
from turnout.sources.schedule import quarantine_table

# Synthetic test lines that are deliberately not valid JSON objects.
INVALID_JSON_OBJECTS = [
    None,
    "",
    "export resumed",
    "null",
    "7",
    '[{"_id": "a"}]',
    '{"_id": "a", "HeadCount": 1',
    '{"_id": "a"} trailing',
    '{"_id": "a"}{"_id": "b"}',
    '{"_id": "a"},{"_id": "b"}]',
    '{"_id": "a",}',
    '{"_id": "a", 12: 3}',
    '{"_id": "a", "HeadCount": 01}',
    r'{"_id": "a", "SubFor": "cut\1}',
    "{'_id': 'a'}",
    '{"_id": "a", "HeadCount": NaN}',
]
DOCS_WITHOUT_STRING_ID = [
    "{}",
    '{"_id": 7}',
    '{"_id": null}',
    '{"_id": {"a": 1}}',
    '{"_ID": "a"}',
    '{"in": {"_id": "a"}}',
]


def lines(spark, texts):
    return table(spark, "line_no long, line_text string", *enumerate(texts))


def test_invalid_value_nulls_only_its_own_column(spark):
    cases = [
        ("StartTimeLocal", '"2025-03-09T02:30:00"', datetime(2025, 3, 9, 2, 30)),
        *[
            ("StartTimeLocal", text, None)
            for text in ('"2025-02-30T09:00:00"', '"2025-01-31T09:00:00Z"', "5")
        ],
        *[
            ("EndTimeLocal", text, None)
            for text in (
                '"2025-01-31"',
                '"2025-01-31T24:00:00"',
                '"2025-01-31T09:00:60"',
            )
        ],
        *[("StartHour", text, 9) for text in ("9", '"9"', "9.0")],
        *[
            ("StartHour", text, None)
            for text in ("9.5", '"noon"', "true", "3000000000", '""')
        ],
        ("BelongToBranchId", '"9007199254740993"', 9007199254740993),
        *[("HeadCount", text, 12.5) for text in ("12.5", '"12.5"', "1.25e1")],
        *[("HeadCount", text, None) for text in ('"NaN"', '"12d"', "[4, 5]", "false")],
        ("Canceled", "false", False),
        *[("Deleted", text, None) for text in ('"true"', "1", '{"a": 1, "a": 2}')],
        ("Deleted", '{"x": {"a": 1, "a": 2}, "ClassName": "inner"}', None),
        *[
            ("Classroom", text, text)
            for text in (
                "20250131.5",
                "1.50",
                "1e999",
                "-0",
                "true",
                '{"#1":["2#",1.50]}',
            )
        ],
        *[
            ("StartHour", text, None)
            for text in (
                '"1e-30"',
                "9.0000000000000000001",
                "1e999999999999",
                '"9#"',
                '"."',
            )
        ],
        *[("StartHour", text, 10) for text in ("1e1", "0.10e2", "1000e-2", '"+10."')],
        ("StartHour", "0.0e-999", 0),
        ("BelongToBranchId", "9007199254740993.0", 9007199254740993),
        ("SubFor", "4107", "4107"),
        ("SubFor", '""', ""),
        ("ClassType", '{"kind": [1, true]}', '{"kind":[1,true]}'),
        ("ClassDescription", r'" Café\n😀"', " Café\n😀"),
        ("Instructor", '"Ada", "Instructor": "Bo"', "Bo"),
    ]
    texts = [
        f'{{"{field}": {text}, "_id": "id", "ClassName": "Yoga"}}'
        for field, text, _ in cases
    ]
    rows = parse_documents(lines(spark, texts)).orderBy("line_no").collect()
    assert [
        row[DOCUMENT_FIELDS[case[0]]] for row, case in zip(rows, cases, strict=True)
    ] == [case[2] for case in cases]
    assert {(row.session_id, row.class_name) for row in rows} == {("id", "Yoga")}


def test_keeps_latest_valid_line_and_rerun_overwrites_both_tables(spark, tmp_path):
    paths = str(tmp_path / "schedule"), str(tmp_path / "quarantine")
    valid_lines = [
        '{"_id": "a", "HeadCount": 1}',
        ' {"HeadCount": 2, "_id": "a"} ',
        '{"_id": ""}',
    ]
    invalid_lines = INVALID_JSON_OBJECTS + DOCS_WITHOUT_STRING_ID
    load_documents(lines(spark, ['{"_id": "stale"}', "stale"]), *paths)
    schedule = load_documents(lines(spark, valid_lines + invalid_lines), *paths)
    assert collect_by_key(schedule.read(), "head_count") == {"a": 2, "": None}
    quarantine_df = quarantine_table(spark, paths[1]).read()
    assert collect_by_key(quarantine_df, "line_text", key="line_no") == dict(
        enumerate(invalid_lines, len(valid_lines))
    )


def test_field_profile_counts_top_level_fields_by_their_last_value(spark):
    objects = [
        '{"a": 1, "a": "2", "b": {"x": 1, "x": 2}, "A": null}',
        r'{"a": "true", "b": [1], "say \"#\"": false, "": -1e999}',
        '{"a": -0.5, "b": "{\\\\"}',
        "{}",
    ]
    profile = document_field_profile(lines(spark, objects + INVALID_JSON_OBJECTS))
    seen_once = [
        ("a", "number"),
        ("A", "null"),
        ("b", "object"),
        ("b", "array"),
        ("b", "string"),
    ]
    seen_once += [('say "#"', "boolean"), ("", "number")]
    assert set(map(tuple, profile.collect())) == {
        ("a", "string", 2, 0.5),
        *((*pair, 1, 0.25) for pair in seen_once),
    }


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    keys = {
        "slot": "Sunday",
        "class_name": 'Zoë\'s "Box"\n }',
        "class_type": "",
        "instructor": "Ada",
    }
    measures = {
        "mar": 0.1 + 0.2,
        "mar_p05": math.nan,
        "mar_p95": math.inf,
        "total_attendance": 1e-7,
    }
    rows = [
        make_report_row("a", "classDetail", "202501", **keys, **measures),
        make_report_row("b", "class", "000001", mar=None),
    ]
    export_report(
        make_dataframe(
            spark, [make_report_row("stale", "class", "202401")], STORED_REPORT
        ),
        str(tmp_path),
    )
    export_report(make_dataframe(spark, rows, STORED_REPORT), str(tmp_path))

    exported = collect_by_key(
        read_export(spark, str(tmp_path)),
        "week_key",
        "mar",
        "field_count",
        "document",
        key="report_id",
    )
    parsed = {key: values[:3] for key, values in exported.items()}
    assert parsed == {"a": ("202501", 0.1 + 0.2, 17), "b": ("000001", None, 13)}
    assert json.loads(exported["a"][3], parse_constant=pytest.fail) == {
        "_id": "a",
        "type": "classDetail",
        "BelongToBranchId": 1,
        "BranchName": "1",
        "Month": "202501",
        "Week": "202501",
        "HourWeekGrp": "Sunday",
        "ClassName": keys["class_name"],
        "ClassType": "",
        "Instructor": "Ada",
        "Avg Attendance": None,
        "MAR": 0.1 + 0.2,
        "MAR_5Percent": None,
        "MAR_95Percent": None,
        "MAR_range": None,
        "Num Class": 1,
        "Total Attendance": 1e-7,
    }


def test_unwraps_mongodb_extended_json_values(spark):
    nine_am = datetime(2025, 1, 31, 9)
    valid_dates = {
        '"2025-01-31T09:00:00Z"': nine_am,
        '"2025-01-31T04:00:00.5-0500"': nine_am.replace(microsecond=500_000),
        '"2025-01-31T14:30:00+05:30"': nine_am,
        "1738314000000": nine_am,
        '{"$numberLong": "-1"}': datetime(1969, 12, 31, 23, 59, 59, 999_000),
        "253402300799999": datetime(9999, 12, 31, 23, 59, 59, 999_000),
    }
    invalid_dates = [
        '"2025-01-31T09:00:00"',
        '"2025-02-30T09:00:00Z"',
        '"0001-01-01T00:00:00+01:00"',
        '"1738314000000"',
    ]
    invalid_dates += [
        '"2025-01-31T09:00:00.1234Z"',
        "253402300800000",
        "9" * 18,
        "1.5",
        "null",
        '0, "zone": "x"',
    ]
    cases = [
        *[
            ("StartTimeLocal", f'{{"$date": {text}}}', ts)
            for text, ts in (valid_dates | dict.fromkeys(invalid_dates)).items()
        ],
        ("EndTimeLocal", '"2025-01-31T09:00:00"', nine_am),
        ("EndTimeLocal", "1738314000000", None),
        ("StartHour", '{"$numberDouble": "9.0"}', 9),
        *[
            ("StartHour", f'{{"$numberInt": {text}}}', None)
            for text in ('"9.5"', "9", "null", '"9", "x": "1"')
        ],
        ("BelongToBranchId", '{"$numberLong": "9007199254740993"}', 9007199254740993),
        ("HeadCount", '{"$numberDecimal": "12.5"}', 12.5),
        *[
            ("HeadCount", f'{{"$numberDouble": "{text}"}}', None)
            for text in ("Infinity", "1e999")
        ],
        ("SubFor", r'{"$numberInt": "0\"7"}', '0"7'),
        ("SubFor", '{"$date": 5}', '{"$date":5}'),
        ("ClassDescription", r'"{\"$oid\":\"x\"}"', '{"$oid":"x"}'),
    ]
    texts = [
        f'{{"{field}": {text}, "_id": {{"$oid": "id"}}}}' for field, text, _ in cases
    ]
    rows = (
        parse_documents(lines(spark, texts), store_notation=True)
        .orderBy("line_no")
        .toArrow()
        .to_pylist()
    )
    assert [
        row[DOCUMENT_FIELDS[case[0]]] for row, case in zip(rows, cases, strict=True)
    ] == [case[2] for case in cases]
    assert {row["session_id"] for row in rows} == {"id"}
