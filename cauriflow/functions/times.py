"""Date and time arithmetic on local timestamps, independent of the session time zone.

Several built-ins, such as `date_trunc` and `unix_timestamp`, first convert a local timestamp to an
instant. That shifts timestamps that fall into a daylight-saving gap, so they are avoided here.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    element_at,
    expr,
    floor,
    lit,
    make_dt_interval,
    month,
    substring,
    timestamp_seconds,
    trunc,
    try_to_timestamp,
    unix_seconds,
    weekday,
    when,
    year,
)

from cauriflow.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# French month names, January first.
MONTH_NAMES = (
    "Janvier",
    "Février",
    "Mars",
    "Avril",
    "Mai",
    "Juin",
    "Juillet",
    "Août",
    "Septembre",
    "Octobre",
    "Novembre",
    "Décembre",
)

_TIMESTAMP_REGEX = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_local_time(text: ColumnOrName) -> Column:
    """Strictly parse `yyyy-MM-dd HH:mm:ss`, returning null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_REGEX), text.try_cast("timestamp_ntz"))


def parse_time_as(text: ColumnOrName, pattern: str) -> Column:
    """Parse a local timestamp to second precision using a Spark pattern; null if parsing fails."""
    utc_text = concat(text, lit(" Z"))
    return as_local_time(try_to_timestamp(utc_text, lit(f"{pattern} X")))


def start_of(day: date) -> Column:
    return lit(day).cast("timestamp_ntz")


def duration(seconds: Column | int) -> Column:
    return make_dt_interval(secs=lit(seconds))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds between two local timestamps, truncating fractional seconds."""
    return (as_column(end) - as_column(start)).cast("long")


def epoch_second(timestamp: ColumnOrName) -> Column:
    return seconds_between(_epoch(), timestamp)


def from_epoch_second(epoch_seconds: ColumnOrName) -> Column:
    return _epoch() + duration(as_column(epoch_seconds))


def period_number(epoch_seconds: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length time bucket containing `epoch_seconds`."""
    return floor(as_column(epoch_seconds) / period_seconds)


def as_instant(timestamp: ColumnOrName) -> Column:
    """Interpret a local timestamp as UTC, since watermarks and windows require an instant."""
    return timestamp_seconds((as_column(timestamp) - _epoch()).cast("decimal(18,6)"))


def as_local_time(instant: ColumnOrName) -> Column:
    """Convert an instant to a local timestamp, inverting `as_instant` at second precision."""
    return from_epoch_second(unix_seconds(instant))


def day_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a date or local timestamp as `yyyy-MM`."""
    return substring(day_of(timestamp).cast("string"), 1, 7)


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month, a cheaper grouping key than the month label."""
    return trunc(day_of(timestamp), "month")


def month_number(timestamp: ColumnOrName) -> Column:
    """Return a month index that increases by one for each calendar month."""
    return year(timestamp) * 12 + month(timestamp)


def month_name(timestamp: ColumnOrName) -> Column:
    return element_at(lit(list(MONTH_NAMES)), month(timestamp))


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Return true for Saturday and Sunday, and false for weekdays and null timestamps."""
    return coalesce(weekday(timestamp) >= 5, lit(False))
