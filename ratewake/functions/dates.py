"""UTC date arithmetic and strict ISO 8601 parsing and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    collect_set,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    sort_array,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    zip_with,
)

from ratewake.functions.arrays import let
from ratewake.functions.text import concat, matches

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN
    + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?:Z|[+-][0-9]{2}:[0-9]{2})"
)


def utc_day(instant: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def epoch_hour(instant: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(instant) / SECONDS_PER_HOUR)


def truncate_to_utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(epoch_hour(instant) * SECONDS_PER_HOUR)


def seconds_between(start: Column, end: Column) -> Column:
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def parse_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date with an optional ``T00:00:00`` suffix; return null if invalid."""
    return when(matches(text, _DATE_PATTERN + "(?:T00:00:00)?"), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp with seconds, up to six fractional digits and a UTC offset; return null if invalid."""
    return when(matches(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def format_iso_timestamp(instant: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss[.SSSSSS]Z`` in UTC, omitting the fraction when it is zero."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_string = timestamp_add("SECOND", unix_seconds(instant), epoch).cast("string")
    micros = pmod(unix_micros(instant), lit(MICROS_PER_SECOND))
    fraction = when(micros == 0, "").otherwise(
        concat(".", lpad(micros.cast("string"), 6, "0"))
    )
    return concat(replace(utc_string, lit(" "), lit("T")), fraction, "Z")


def max_gap_days(date_column: Column | str) -> Column:
    """Aggregate the largest gap in days between consecutive distinct dates; null for fewer than two dates.

    The aggregation state is a set of dates that is partially aggregated before the shuffle, so its size is
    bounded by the date range regardless of the group's row count.
    """

    def compute_max_gap(dates: Column) -> Column:
        next_dates = F.slice(dates, 2, array_size(dates))
        return array_max(
            zip_with(next_dates, dates, lambda end, start: datediff(end, start))
        )

    return let(sort_array(collect_set(date_column)), compute_max_gap)
