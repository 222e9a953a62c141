import math
from datetime import date, datetime, timedelta

import pytest

from tests.building import (
    SAMPLE_TUESDAY,
    collect_by_key,
    controls,
    make_dataframe,
    ids,
    session,
    table,
)
from turnout.operators import cleaning, keyword_rules
from turnout.operators.validation import validate_schedule
from turnout.settings import RunSettings, RunWindow

WINDOW = RunWindow("20250216", 14)
ONE_SECOND = timedelta(seconds=1)
SATURDAY = datetime(2025, 1, 18, 9)
HOLIDAY = datetime(2025, 1, 20, 9)

CLEANING_CASES = [
    ("window", {"start": WINDOW.start}),
    ("window", {"end_time_local": WINDOW.end, "canceled": True}),
    ("window", {"end_time_local": None}),
    ("modelled", {"start": WINDOW.start + ONE_SECOND}),
    ("modelled", {"end_time_local": WINDOW.end - ONE_SECOND}),
    ("live", {"canceled": True, "head_count": None}),
    ("live", {"deleted": True}),
    ("live", {"sub_for": ""}),
    ("modelled", {"canceled": False, "deleted": None}),
    ("closed_day", {"start": SATURDAY, "head_count": 0.0, "class_name": "Barred"}),
    ("closed_day", {"start": HOLIDAY, "head_count": -0.0}),
    ("modelled", {"head_count": 0.0}),
    ("modelled", {"start": HOLIDAY}),
    ("catalog", {"class_name": "Barred", "head_count": None}),
    ("modelled", {"class_name": "barred"}),
    ("modelled", {"class_name": None, "class_type": None, "instructor": None}),
    ("head_count", {"start": SATURDAY, "head_count": None}),
    ("head_count", {"head_count": math.nan}),
    ("head_count", {"head_count": -math.inf}),
    (
        "keyword",
        {"class_description": "x" * 30_000 + "\nPRIVATE", "class_name": "Gala"},
    ),
    ("rare_class", {"class_name": "Gala", "classroom": None}),
    ("unscorable", {"classroom": None}),
    ("unscorable", {"head_count": -1.0}),
]


@pytest.fixture(scope="module")
def judged(spark):
    schedule = make_dataframe(
        spark,
        [
            session(f"{i:02d}", **overrides)
            for i, (_, overrides) in enumerate(CLEANING_CASES)
        ],
    )
    catalog = [
        ("Barred", False),
        ("Barred", False),
        ("Barred", True),
        ("Yoga", None),
        (None, False),
    ]
    return schedule, controls(
        spark, catalog, [("description", "private")], [HOLIDAY.date(), date(2025, 1, 1)]
    )


def test_session_outcome_is_first_failed_check(spark, judged):
    outcomes = cleaning.session_outcomes(
        *judged, table(spark, "class_name string", ("Gala",)), WINDOW
    )
    assert collect_by_key(outcomes, "outcome") == {
        f"{i:02d}": outcome for i, (outcome, _) in enumerate(CLEANING_CASES)
    }


def test_prepare_sessions_keeps_rows_that_reach_rare_class_check(judged):
    downstream_outcomes = ("rare_class", "unscorable", "modelled")
    expected_ids = [
        f"{i:02d}"
        for i, (outcome, _) in enumerate(CLEANING_CASES)
        if outcome in downstream_outcomes
    ]
    assert ids(cleaning.prepare_sessions(*judged, RunSettings(WINDOW))) == expected_ids


@pytest.mark.parametrize(
    ("pattern", "kept"),
    [
        ("yoga", ["nameless", "tango"]),
        ("^p.wer", ["nameless", "tango"]),
        ("^über", ["nameless", "power"]),
        (r"(?<=power )y\w++", ["nameless", "tango"]),
        ("Yoga", ["nameless", "power", "tango"]),
        ("it's", ["nameless", "power", "tango"]),
    ],
)
def test_patterns_match_against_lowercased_text(spark, pattern, kept):
    names = {"power": "Power Yoga", "tango": "Über Tango", "nameless": None}
    sessions = make_dataframe(
        spark, [session(key, class_name=name) for key, name in names.items()]
    )
    rules = controls(spark, rules=[("classname", pattern)]).rules
    assert ids(keyword_rules.apply_keyword_rules(sessions, rules)) == kept


def test_invalid_rules_are_logged_and_drop_no_rows(spark, caplog):
    invalid_rules = [
        ("ClassName", "yoga"),
        (None, "yoga"),
        ("classname", "yoga("),
        ("classname", ""),
        ("classname", None),
    ]
    filtered_df = keyword_rules.apply_keyword_rules(
        make_dataframe(spark, [session("a")]),
        controls(spark, rules=invalid_rules).rules,
    )
    assert ids(filtered_df) == ["a"]
    assert [message.rpartition(" ")[2] for message in caplog.messages] == [
        "unknown_category"
    ] * 2 + ["bad_pattern"] * 3


@pytest.mark.parametrize("page_size", [100, 2])
def test_rule_impact_is_independent_of_page_size(spark, monkeypatch, page_size):
    monkeypatch.setattr(keyword_rules, "RULES_PER_PASS", page_size)
    sessions = make_dataframe(
        spark,
        [session("a"), session("b", instructor="Bo"), session("c", class_name="Box")],
    )
    duplicate_rule = ("instructor", "bo")
    rule_rows = [
        ("classname", "yoga"),
        duplicate_rule,
        ("colour", "red"),
        duplicate_rule,
        ("classroom", "pool"),
    ]
    rules = controls(spark, rules=rule_rows).rules
    impact = keyword_rules.keyword_rule_impact(sessions, rules).orderBy("rule_id")
    assert [tuple(row[2:]) for row in impact.collect()] == [
        ("ok", 2, 1),
        ("ok", 1, 0),
        ("unknown_category", 0, 0),
        ("ok", 1, 0),
        ("ok", 0, 0),
    ]
    assert ids(keyword_rules.apply_keyword_rules(sessions, rules)) == ["c"]


def test_validate_schedule_reports_data_quality_issues(spark):
    cases = {
        "sound": ({"head_count": math.nan, "instructor": ""}, []),
        "undated": ({"start": None}, ["missing_time"]),
        "instant": ({"end_time_local": SAMPLE_TUESDAY}, ["bad_duration"]),
        "misfiled": (
            {"start_hour": None, "weekday_name": "Tue"},
            ["hour_mismatch", "weekday_mismatch"],
        ),
        "homeless": (
            {"branch_id": None, "class_type": None},
            ["missing_name", "missing_room"],
        ),
        "negative": ({"head_count": -1.0}, ["bad_head_count"]),
        "endless": ({"head_count": math.inf}, ["bad_head_count"]),
        "half": ({"head_count": 2.5}, ["bad_head_count"]),
    }
    rows = [
        session(name, classroom=name, **overrides)
        for name, (overrides, _) in cases.items()
    ]
    issues_df = validate_schedule(
        make_dataframe(
            spark, rows + [session(name) for name in ("copy2", "copy1", "copy3")]
        )
    )
    expected = [
        (name, issue) for name, (_, issues) in cases.items() for issue in issues
    ]
    expected += [("copy2", "double_entry"), ("copy3", "double_entry")]
    assert sorted(row[:2] for row in issues_df.collect()) == sorted(expected)
