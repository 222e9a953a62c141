"""Calendar keys and date parsing.

Keys are built from date parts rather than with ``date_format``, which would pass a local time through
the session's time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.settings import WeekMode


def _zero_pad(number: str, width: int) -> Column:
    return F.expr(f"lpad(CAST({number} AS STRING), {width}, '0')")


def date_key(moment: str) -> Column:
    """yyyyMMdd."""
    return _zero_pad(
        f"year({moment}) * 10000 + month({moment}) * 100 + day({moment})", 8
    )


def month_key(moment: str) -> Column:
    """yyyyMM."""
    return _zero_pad(f"year({moment}) * 100 + month({moment})", 6)


def week_key(moment: str, week_mode: WeekMode = WeekMode.CALENDAR) -> Column:
    """The calendar or ISO year, followed by the two-digit ISO week."""
    year = (
        f"extract(YEAROFWEEK FROM {moment})"
        if week_mode == WeekMode.ISO
        else f"year({moment})"
    )
    return _zero_pad(f"{year} * 100 + weekofyear({moment})", 6)


def report_month(moment: str, week_mode: WeekMode = WeekMode.CALENDAR) -> Column:
    """The month that a whole week is reported under.

    ISO weeks go by their own Monday. Calendar week n goes by the year's n-th Monday, which is a week
    later in years that start on a Tuesday, Wednesday or Thursday.
    """
    day = f"CAST({moment} AS DATE)"
    if week_mode == WeekMode.ISO:
        return month_key(f"date_sub({day}, weekday({day}))")
    first_monday = f"next_day(date_sub(trunc({day}, 'YEAR'), 1), 'Mon')"
    return month_key(f"date_add({first_monday}, 7 * (weekofyear({day}) - 1))")


def iso_week_start(key: str) -> Column:
    """The Monday of a yyyyww key read as an ISO week; null if there is no such week."""
    year = f"try_cast(left({key}, 4) AS INT)"
    week = f"try_cast(right({key}, 2) AS INT)"
    first_monday = f"next_day(make_date({year} - 1, 12, 28), 'Mon')"
    monday = f"date_add({first_monday}, 7 * ({week} - 1))"
    return F.expr(
        rf"IF({key} RLIKE r'\A(?!0000)[0-9]{{6}}\z' AND weekofyear({monday}) = {week}, {monday}, NULL)"
    )


def minutes_between(start: str, end: str) -> Column:
    """Wall-clock minutes from ``start`` to ``end``, with fractions."""
    return F.expr(f"CAST(CAST({end} - {start} AS DECIMAL(24, 6)) AS DOUBLE) / 60")


def parse_month_day_year(text: str) -> Column:
    """Text such as 08-18-2019 or 8-1-2019 as a date; null for anything else."""
    layout = r"r'\A([0-9]{1,2})-([0-9]{1,2})-(?!0000)([0-9]{4})\z'"
    return F.expr(
        f"IF({text} RLIKE {layout}, try_cast(regexp_replace({text}, {layout}, '$3-$1-$2') AS DATE), NULL)"
    )


def parse_local_time(text: str) -> Column:
    """Text such as 2025-01-31T09:00:00 as a local time; null for anything else."""
    layout = r"r'\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z'"
    return F.expr(f"IF({text} RLIKE {layout}, try_cast({text} AS TIMESTAMP_NTZ), NULL)")
