from datetime import datetime

import pytest

from turnout.errors import SettingsError
from turnout.settings import (
    BiasRule,
    Resampling,
    RunSettings,
    RunWindow,
    VoteRule,
    WeekMode,
)


def test_window_ends_on_run_date_and_spans_whole_weeks():
    window = RunWindow("20250216", 14)
    assert (window.start, window.end) == (
        datetime(2024, 11, 10, 23, 59, 59),
        datetime(2025, 2, 16, 23, 59, 59),
    )


@pytest.mark.parametrize(
    "run_date",
    [
        "2025-02-16",
        "20250230",
        "2025216",
        "20250216\n",
        "２０２５０２１６",
        "",
        None,
        20250216,
    ],
)
def test_rejects_invalid_run_dates(run_date):
    with pytest.raises(SettingsError):
        RunWindow(run_date)


@pytest.mark.parametrize("weeks", [0, -1, 1.5, "14", True, 10**7])
def test_rejects_invalid_window_lengths(weeks):
    with pytest.raises(SettingsError):
        RunWindow("20250216", weeks)


def test_replaceable_week_rejects_key_with_wrong_year():
    assert RunWindow("20250216").replaceable_week() == "202507"
    assert RunWindow("20241230").replaceable_week(WeekMode.ISO) == "202501"
    with pytest.raises(SettingsError, match="202401"):
        RunWindow("20241230").replaceable_week()


def test_whole_weeks_excludes_partial_first_week():
    assert RunWindow("20250105", 2).whole_weeks() == ["202452", "202501"]
    assert RunWindow("20250108", 2).whole_weeks() == ["202501", "202502"]


@pytest.mark.parametrize(
    "build",
    [
        lambda: VoteRule(cutoff=1.5),
        lambda: VoteRule(lower=0.9, upper=0.1),
        lambda: VoteRule(min_votes=0),
        lambda: Resampling(replicates=0),
        lambda: Resampling(seed=-1),
        lambda: Resampling(fraction=0),
        lambda: Resampling(max_tries=99),
        lambda: Resampling(fraction=0.5, max_tries=None),
        lambda: BiasRule(low=0.95),
        lambda: RunSettings(RunWindow("20250216"), week_mode="lunar"),
    ],
)
def test_rejects_other_invalid_settings(build):
    with pytest.raises(SettingsError):
        build()
