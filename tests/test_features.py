import math
from datetime import date, datetime, timedelta

import pytest

from tests.building import collect_by_key, controls, make_dataframe, session, table
from turnout.functions.dates import iso_week_start, minutes_between
from turnout.model.factors import encode_factors, impute_median, rare_factor_levels
from turnout.operators import features
from turnout.queries.folder import read
from turnout.settings import WeekMode
from turnout.sources.holidays import us_federal_holidays


def test_calendar_keys_match_standard_library_over_thirty_years(spark):
    days = [
        datetime(2005, 1, 1, 2, 30) + timedelta(days=offset) for offset in range(11_000)
    ]
    sessions = make_dataframe(
        spark, [session(str(day), day) for day in days] + [session("undated", None)]
    )
    keys = ("date_key", "model_month", "week_key", "report_month")

    def get_calendar_keys(day):
        first_monday = date(day.year, 1, 1) + timedelta(
            days=-date(day.year, 1, 1).weekday() % 7
        )
        return (
            f"{day:%Y%V}",
            f"{first_monday + timedelta(weeks=day.isocalendar().week - 1):%Y%m}",
        )

    def get_iso_keys(day):
        return f"{day:%G%V}", f"{day - timedelta(days=day.weekday()):%Y%m}"

    for mode, get_week_and_month in (
        (WeekMode.CALENDAR, get_calendar_keys),
        (WeekMode.ISO, get_iso_keys),
    ):
        expected = {
            str(day): (f"{day:%Y%m%d}", f"{day:%Y%m}", *get_week_and_month(day))
            for day in days
        }
        assert collect_by_key(
            features.add_calendar_keys(sessions, mode), *keys
        ) == expected | {"undated": (None,) * 4}


def test_week_key_conflicts_report_calendar_and_iso_keys(spark):
    days = [
        datetime(2024, 12, 30),
        datetime(2024, 12, 30, 9),
        datetime(2021, 1, 1),
        datetime(2025, 1, 14),
        None,
    ]
    conflicts = features.week_key_conflicts(
        make_dataframe(spark, [session(str(day), day) for day in days])
    )
    assert sorted(map(tuple, conflicts.collect())) == [
        ("20210101", "202153", "202201", "202053", "202012", 1),
        ("20241230", "202401", "202401", "202501", "202412", 2),
    ]


def test_time_slots_use_stored_hour_and_exact_weekday_name(spark):
    cases = {
        (4, "Monday"): ("Night", "M-W", "Weekday Night"),
        (5, "Wednesday"): ("Early morning", "M-W", "Weekday Early Morning"),
        (8, "Thursday"): ("Morning", "Thursday", "Weekday Morning"),
        (12, "Friday"): ("Noon", "Friday", "Weekday Noon"),
        (16, "Tuesday"): ("Afternoon", "M-W", "Weekday Afternoon"),
        (18, "Friday"): ("Evening", "Friday", "Weekday Evening"),
        (19, "Saturday"): ("Night", "Saturday", "Saturday"),
        (24, "Sunday"): ("null", "Sunday", "noMatch"),
        (None, "Monday"): ("null", "M-W", "noMatch"),
        (9, "MONDAY"): ("Morning", "null", "noMatch"),
        (9, None): ("Morning", "null", "noMatch"),
    }
    sessions = make_dataframe(
        spark,
        [
            session(str(case), start_hour=case[0], weekday_name=case[1])
            for case in cases
        ],
    )
    slots = collect_by_key(
        features.add_time_slots(sessions), "hour_group", "weekday_group", "slot"
    )
    assert slots == {str(case): expected for case, expected in cases.items()}


def test_room_requires_branch_and_classroom(spark):
    sessions = make_dataframe(
        spark,
        [
            session("a", classroom=" x"),
            session("b", classroom=None),
            session("c", branch_id=None),
        ],
    )
    assert collect_by_key(features.add_time_slots(sessions), "room") == {
        "a": "1_ x",
        "b": None,
        "c": None,
    }


def test_weekday_labels_require_exact_names(spark):
    labels = {"Monday": "0_Mon", "Sunday": "6_Sun", "Mon": None, "Friday ": None}
    sessions = make_dataframe(
        spark, [session(name, weekday_name=name) for name in labels]
    )
    assert (
        collect_by_key(features.add_weekday_label(sessions), "weekday_label") == labels
    )


def test_duplicate_holiday_does_not_duplicate_sessions(spark):
    days = {
        "holiday": datetime(2019, 7, 4),
        "friday": datetime(2019, 7, 5, 23),
        "saturday": datetime(2019, 7, 6),
    }
    days["no"] = None
    holidays = controls(spark, holidays=[date(2019, 7, 4)] * 2).holidays
    flagged_df = features.add_business_day(
        make_dataframe(spark, [session(*item) for item in days.items()]), holidays
    )
    assert collect_by_key(flagged_df, "is_business_day") == {
        "holiday": False,
        "friday": True,
        "saturday": False,
        "no": None,
    }


def test_generated_holidays_match_reference_calendar(spark, small_tables):
    expected = {
        row.holiday_date
        for row in read(spark, small_tables, "holiday_calendar").collect()
    }
    generated = dict(us_federal_holidays(spark, 2019, 2026).collect())
    assert set(generated) == expected
    assert generated[date(2021, 12, 31)] and not generated[date(2022, 1, 1)]


def test_date_parsing_requires_full_format_match(spark):
    valid = {
        "08-18-2019": date(2019, 8, 18),
        "8-1-2019": date(2019, 8, 1),
        "10-10-1582": date(1582, 10, 10),
    }
    invalid = [
        "02-29-2025",
        "8-1-19",
        "8/1/2019",
        "2019-08-01",
        " 8-1-2019",
        "8-1-2019\n",
        "8-1-2019 9:00",
        "1-1-0000",
        "",
    ]
    raw_df = table(
        spark, "typed string", *((text,) for text in [*valid, *invalid, None])
    )
    parsed_df = features.parse_date_column(raw_df, "typed", "day")
    assert collect_by_key(parsed_df, "day", key="typed") == valid | dict.fromkeys(
        [*invalid, None]
    )


def test_iso_week_start_returns_monday_only_for_valid_weeks(spark):
    keys = [
        f"{year}{week:02d}"
        for year in range(1995, 2036)
        for week in (0, 1, 2, 52, 53, 54, 99)
    ]

    def get_week_start(key):
        try:
            return date.fromisocalendar(int(key[:4]), int(key[4:]), 1)
        except ValueError:
            return None

    malformed = ["2025-1", "20251", "2025011", "000001", "", "week"]
    weeks = table(spark, "week string", *((key,) for key in keys + malformed))
    actual = collect_by_key(
        weeks.withColumn("monday", iso_week_start("week")), "monday", key="week"
    )
    assert actual == {key: get_week_start(key) for key in keys} | dict.fromkeys(
        malformed
    )


def test_durations_ignore_daylight_saving(spark):
    dst_session = session(
        "a", datetime(2025, 3, 9, 1, 30), end_time_local=datetime(2025, 3, 9, 2, 30, 30)
    )
    assert (
        make_dataframe(spark, [dst_session])
        .select(minutes_between("start_time_local", "end_time_local"))
        .first()[0]
        == 60.5
    )


def test_impute_median_fills_missing_values_except_in_all_null_columns(spark):
    values = [1.0, -4.0, 2.0, 9.0, None, math.nan, math.inf]
    df = table(
        spark,
        "session_id int, a double, b int",
        *((n, value, None) for n, value in enumerate(values)),
    )
    imputed = collect_by_key(impute_median(df, ["a", "b"]), "a", "b", "missing_values")
    assert (
        list(imputed.values())
        == [(value, None, 1) for value in values[:4]] + [(1.5, None, 2)] * 3
    )


def test_factor_levels_are_encoded_in_code_point_order_by_component(spark):
    schema = "session_id string, model_month string, room string, hour_group string, weekday_group string"
    sessions = table(
        spark,
        schema,
        ("a", "202501", "9_A", "Noon", "M-W"),
        ("b", "202412", "10_A", "null", "Friday"),
        ("c", "202501", "10_A", "Noon", "Sunday"),
        ("d", "202501", None, "Noon", "Sunday"),
    )
    codes = collect_by_key(
        encode_factors(sessions), "month_code", "room_code", "time_code", "cell_code"
    )
    assert codes == {"a": (1, 1, 0, 2), "b": (0, 0, 2, 1), "c": (1, 0, 1, 0)}


def test_rare_factor_levels_are_flagged_by_miss_probability(spark):
    sessions = table(
        spark, "room string, month string", ("thin", "all"), *[("busy", "all")] * 9
    )
    actual = collect_by_key(
        rare_factor_levels(sessions, ["room", "month"]),
        "miss_chance",
        "rare",
        key="level_value",
    )
    assert actual == {
        "thin": (pytest.approx(0.9**10), True),
        "busy": (pytest.approx(1e-10), False),
        "all": (0, False),
    }
