"""Run settings. Each class validates its values, so an invalid setting fails the job before it reads any data."""

import re
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta
from enum import StrEnum

from turnout.errors import SettingsError


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(message)


def _is_count(value: object, least: int = 1) -> bool:
    return isinstance(value, int) and not isinstance(value, bool) and value >= least


class WeekMode(StrEnum):
    """How week keys are derived from dates.

    ``CALENDAR`` combines the calendar year with the ISO week number, as published reports do. It maps
    30 December 2024 to 202401. ``ISO`` uses the ISO year, which gives 202501.
    """

    CALENDAR = "calendar"
    ISO = "iso"

    def key_of(self, day: date) -> str:
        iso = day.isocalendar()
        return f"{iso.year if self == WeekMode.ISO else day.year:04d}{iso.week:02d}"


@dataclass(frozen=True)
class RunWindow:
    """A lookback window of ``weeks`` full weeks, ending on the last second of ``run_date`` (yyyyMMdd)."""

    run_date: str
    weeks: int = 14

    def __post_init__(self) -> None:
        _require(
            isinstance(self.run_date, str)
            and re.fullmatch(r"[0-9]{8}", self.run_date) is not None,
            f"the run date must be yyyyMMdd text, not {self.run_date!r}",
        )
        _require(
            _is_count(self.weeks),
            f"the window must be a positive number of weeks, not {self.weeks!r}",
        )
        try:
            days_available = self.day.toordinal()
        except ValueError as error:
            raise SettingsError(
                f"the run date {self.run_date} does not exist"
            ) from error
        _require(
            7 * self.weeks < days_available,
            f"a window of {self.weeks} weeks starts before year 1",
        )

    @property
    def day(self) -> date:
        return date.fromisoformat(self.run_date)

    @property
    def end(self) -> datetime:
        return datetime.combine(self.day, time(23, 59, 59))

    @property
    def start(self) -> datetime:
        return self.end - timedelta(weeks=self.weeks)

    def week_key(self, week_mode: WeekMode = WeekMode.CALENDAR) -> str:
        """Return the week key of the run date."""
        return WeekMode(week_mode).key_of(self.day)

    def whole_weeks(self, week_mode: WeekMode = WeekMode.ISO) -> list[str]:
        """Return the keys of the weeks that the window covers from Monday onward, in chronological order."""
        num_days = 7 * (self.weeks - 1) + self.day.isoweekday()
        keys = (
            WeekMode(week_mode).key_of(self.day - timedelta(days=offset))
            for offset in reversed(range(num_days))
        )
        return list(dict.fromkeys(keys))

    def days_elsewhere(self, week_key: str, week_mode: WeekMode) -> list[date]:
        """Return dates outside the window whose key collides with ``week_key``, at the opposite end of its year."""
        year = int(week_key[:4])
        boundary_days = [date(year, 1, day) for day in range(1, 11)] + [
            date(year, 12, day) for day in range(22, 32)
        ]
        matching_days = (
            day for day in boundary_days if WeekMode(week_mode).key_of(day) == week_key
        )
        return [
            day
            for day in matching_days
            if WeekMode.ISO.key_of(day) not in self.whole_weeks()
        ]

    def replaceable_week(self, week_mode: WeekMode = WeekMode.CALENDAR) -> str:
        """Return the run date's week key, or raise if replacing it would overwrite a week a year apart."""
        key = self.week_key(week_mode)
        iso_key = self.week_key(WeekMode.ISO)
        _require(
            key == iso_key,
            f"run date {self.run_date} has week key {key} but lies in ISO week {iso_key}; "
            "rebuild the whole report or use ISO week keys",
        )
        return key


@dataclass(frozen=True)
class VoteRule:
    """Thresholds for excluding a rare class from the model as an outlier.

    A class is rare once the cumulative share of sessions exceeds ``cutoff``. Each dimension in which its
    median lies outside the ``lower`` to ``upper`` quantiles of its peers adds one outlier vote.
    """

    cutoff: float = 0.95
    lower: float = 0.1
    upper: float = 0.9
    min_votes: int = 3
    dimensions: tuple[str, ...] = ("classroom", "class_type", "instructor", "slot")

    def __post_init__(self) -> None:
        _require(0 <= self.cutoff <= 1, "the tail cutoff must lie between 0 and 1")
        _require(
            0 <= self.lower <= self.upper <= 1,
            "the peer quantiles must be ordered and lie between 0 and 1",
        )
        _require(_is_count(self.min_votes), "removal must take at least one vote")
        _require(len(self.dimensions) > 0, "the vote needs at least one dimension")


@dataclass(frozen=True)
class Resampling:
    """Bootstrap settings: ``replicates`` resamples of size ``int(sessions * fraction)``, within ``max_tries`` attempts.

    Full-size resamples can always cover every factor level, so their ``max_tries`` may be None (unlimited).
    """

    replicates: int = 100
    seed: int = 42
    fraction: float = 1.0
    max_tries: int | None = 20_000

    def __post_init__(self) -> None:
        _require(
            _is_count(self.replicates),
            "the number of resamples must be a positive integer",
        )
        _require(
            _is_count(self.seed, least=0), "the seed must be an integer of 0 or more"
        )
        _require(
            0 < self.fraction <= 1,
            "the resample size must be a fraction above 0 and at most 1",
        )
        if self.max_tries is None:
            _require(
                self.fraction == 1, "only full-size resamples can do without max_tries"
            )
        else:
            _require(
                _is_count(self.max_tries, least=self.replicates),
                "max_tries cannot be less than the resamples",
            )


@dataclass(frozen=True)
class BiasRule:
    """Thresholds for detecting biased classes that distort their instructors' scores.

    A class is biased if the share of its report rows with a ``mar`` above ``noise`` is below ``low`` or
    above ``high``. The model is refitted once the share of biased classes reaches ``refit_share``.
    """

    low: float = 0.1
    high: float = 0.9
    refit_share: float = 0.1
    noise: float = 1e-6

    def __post_init__(self) -> None:
        _require(
            0 <= self.low <= self.high <= 1,
            "the bias bounds must be ordered and lie between 0 and 1",
        )
        _require(
            self.refit_share >= 0 and self.noise >= 0,
            "the refit share and the noise level cannot be negative",
        )


@dataclass(frozen=True)
class RunSettings:
    """All settings that affect a report's metrics. With ``resampling=None`` the model is fitted once."""

    window: RunWindow
    week_mode: WeekMode = WeekMode.CALENDAR
    vote: VoteRule = field(default_factory=VoteRule)
    resampling: Resampling | None = field(default_factory=Resampling)
    bias: BiasRule = field(default_factory=BiasRule)

    def __post_init__(self) -> None:
        _require(
            self.week_mode in tuple(WeekMode), f"unknown week mode {self.week_mode!r}"
        )
