"""The default holiday calendar, used when a run does not provide one."""

from pyspark.sql import DataFrame, SparkSession

# US federal holidays on a fixed date, as (month, day, first year).
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1, 1870),
    "Juneteenth": (6, 19, 2021),
    "Independence Day": (7, 4, 1870),
    "Veterans Day": (11, 11, 1938),
    "Christmas Day": (12, 25, 1870),
}
# US federal holidays on a fixed day of the week, as (month, earliest day, weekday).
FLOATING_HOLIDAYS = {
    "Martin Luther King Jr. Day": (1, 15, "Mon"),
    "Washington's Birthday": (2, 15, "Mon"),
    "Memorial Day": (5, 25, "Mon"),
    "Labor Day": (9, 1, "Mon"),
    "Columbus Day": (10, 8, "Mon"),
    "Thanksgiving Day": (11, 22, "Thu"),
}


def us_federal_holidays(
    spark: SparkSession, first_year: int = 1986, last_year: int = 2100
) -> DataFrame:
    """Return every ``holiday_date`` in the given years, based on the current rules.

    A Saturday holiday is also observed on the preceding Friday, and a Sunday holiday on the following
    Monday; ``is_observed`` flags these extra dates.
    """
    fixed_exprs = [
        f"IF(year >= {since_year}, make_date(year, {month}, {day}), NULL)"
        for month, day, since_year in FIXED_HOLIDAYS.values()
    ]
    floating_exprs = [
        f"next_day(make_date(year, {month}, {day}) - 1, '{weekday}')"
        for month, day, weekday in FLOATING_HOLIDAYS.values()
    ]
    observed_date_expr = (
        "CASE weekday(holiday) WHEN 5 THEN holiday - 1 WHEN 6 THEN holiday + 1 END"
    )
    return (
        spark.range(first_year, last_year + 2, numPartitions=1)
        .selectExpr("int(id) AS year")
        .selectExpr(
            f"explode(array({', '.join(fixed_exprs + floating_exprs)})) AS holiday"
        )
        .selectExpr(
            f"stack(2, holiday, false, {observed_date_expr}, true) AS (holiday_date, is_observed)"
        )
        .filter(f"year(holiday_date) BETWEEN {first_year} AND {last_year}")
    )
