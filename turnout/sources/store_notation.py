"""Parse the document store's Extended JSON, which wraps ids, numbers and dates in single-field objects.

Each function takes a SQL expression for a value tagged by ``turnout.sources.tagged_json``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.functions.dates import parse_local_time
from turnout.sources.tagged_json import STRING_BODY

WRAPPED_STRING_PATTERN = rf'\A\{{"#\$(?:oid|numberInt|numberLong|numberDouble|numberDecimal)":"#{STRING_BODY}"\}}\z'
WRAPPED_MILLIS_PATTERN = (
    r'\A\{"#\$date":(?:"(-?[0-9]+)#"|\{"#\$numberLong":"#([+-]?[0-9]+)"\})\}\z'
)
WRAPPED_ISO_TIMESTAMP_PATTERN = r'\A\{"#\$date":"#([0-9T:-]{19})(?:\.([0-9]{1,3}))?(?:Z|([+-])([01][0-9]|2[0-3]):?([0-5][0-9]))"\}\z'

# Upper bound on the absolute epoch milliseconds of any timestamp in the years 1 to 9999.
MAX_MILLIS = 3 * 10**14


def unwrap(value: str) -> str:
    """Return SQL that extracts the string from an id or number wrapper, leaving other values unchanged."""
    return f"IF({value} RLIKE r'{WRAPPED_STRING_PATTERN}', map_values(from_json({value}, 'map<string, string>'))[0], {value})"


def parse_wrapped_timestamp(value: str) -> Column:
    """Parse a ``$date`` wrapper as a UTC timestamp with millisecond precision; return null for any other value."""
    millis = f"try_cast(regexp_replace({value}, r'{WRAPPED_MILLIS_PATTERN}', '$1$2') AS BIGINT)"
    timestamp_from_millis = F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '0.001' SECOND"
        f" * IF({millis} BETWEEN -{MAX_MILLIS} AND {MAX_MILLIS}, {millis}, NULL)"
    )
    local_time, fraction, sign, hours, minutes = (
        f"regexp_extract({value}, r'{WRAPPED_ISO_TIMESTAMP_PATTERN}', {group})"
        for group in range(1, 6)
    )
    offset_minutes = f"int(concat({sign}, '1')) * (60 * int(concat('0', {hours})) + int(concat('0', {minutes})))"
    utc_adjustment = F.expr(
        f"INTERVAL '0.001' SECOND * (int(rpad({fraction}, 3, '0')) - 60000 * {offset_minutes})"
    )
    utc_timestamp = F.coalesce(
        parse_local_time(local_time) + utc_adjustment, timestamp_from_millis
    )
    return F.when(F.year(utc_timestamp).between(1, 9999), utc_timestamp)
