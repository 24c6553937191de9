"""Event timestamp parsing and derived calendar fields.

Exports contain local timestamps without a time zone, such as ``06/13/2014 09:30:00 PM``. These
expressions are independent of the session time zone and locale, so a timestamp in a
daylight-saving gap is preserved as written.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"\d\d?/\d\d?/(?!0000)\d\d\d\d"
_TIME_PATTERN = r"(?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]"

# 1970-01-01 was a Thursday, three days after Monday.
_EPOCH_WEEKDAY = 3


def _try_parse_date(text: Column) -> Column:
    """Parse a string known to start with ``M/d/yyyy``; null for invalid dates like 30 February."""
    year = F.substring(F.substring_index(text, "/", -1), 1, 4)
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    return F.concat_ws("-", year, month_and_day).try_cast("date")


def parse_event_date(text: Column) -> Column:
    """Parse the date from a valid ``M/d/yyyy h:mm:ss AM`` string; null for any other input."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), _try_parse_date(text)
    )


def parse_seconds_of_day(text: Column) -> Column:
    """Parse the seconds since midnight from an already validated timestamp string.

    The time fields are at fixed byte offsets from the end of the string. Slicing them out is
    faster than using a date-time formatter.
    """
    raw_bytes = text.cast("binary")

    def parse_two_digits(offset_from_end: int) -> Column:
        return (
            F.substring(raw_bytes, -offset_from_end, 2).cast("string").try_cast("int")
        )

    is_pm = F.substring(raw_bytes, -2, 1).cast("string").isin("P", "p")
    hour = parse_two_digits(11) % 12 + F.when(is_pm, 12).otherwise(0)
    return hour * SECONDS_PER_HOUR + parse_two_digits(8) * 60 + parse_two_digits(5)


def make_local_timestamp(day: Column, seconds: Column) -> Column:
    """Build a ``TIMESTAMP_NTZ`` from a date and the seconds since midnight."""
    return day.cast("timestamp_ntz") + seconds.cast("interval second")


def seconds_of_day(ts: Column) -> Column:
    """Return a timestamp's seconds since midnight (0 to 86,399)."""
    return F.hour(ts) * SECONDS_PER_HOUR + F.minute(ts) * 60 + F.second(ts)


def hour_from_seconds(seconds: Column) -> Column:
    """Convert seconds since midnight to the hour of day (0 to 23)."""
    return (seconds / SECONDS_PER_HOUR).cast("int")


def parse_leading_date(text: Column) -> Column:
    """Parse the ``M/d/yyyy`` date before the first space, ignoring the rest; null if invalid."""
    date_str = F.substring_index(text, " ", 1)
    return F.when(date_str.rlike(rf"\A{_DATE_PATTERN}\z"), _try_parse_date(date_str))


def meridiem(hour: Column) -> Column:
    """Return ``AM`` or ``PM`` for an hour of day."""
    return F.when(hour < 12, "AM").when(hour >= 12, "PM")


def hour_label(hour: Column) -> Column:
    """Return the 12-hour clock hour, plus 12 for PM: midnight is 12 and noon is 24."""
    return F.when(hour % 12 == 0, hour + 12).otherwise(hour)


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def week_index(day: Column) -> Column:
    """Return a week index that increments every Monday and is continuous across years."""
    return F.floor((F.unix_date(day) + _EPOCH_WEEKDAY) / 7).cast("int")


def week_index_to_date(index: Column) -> Column:
    """Convert a ``week_index`` to the Monday of that week."""
    return F.date_from_unix_date(index * 7 - _EPOCH_WEEKDAY)


def month_index(day: Column) -> Column:
    """Return a month index that increments every month and is continuous across years."""
    return F.year(day) * 12 + F.month(day) - 1


def month_index_to_date(index: Column) -> Column:
    """Convert a ``month_index`` to the first day of that month."""
    return F.make_date(F.floor(index / 12).cast("int"), index % 12 + 1, F.lit(1))


def count_weekday_occurrences(
    weekday: Column, start_date: Column, end_date: Column
) -> Column:
    """Count the occurrences of an ISO weekday from ``start_date`` to ``end_date``, inclusive."""
    days_until_first = F.pmod(weekday - iso_weekday(start_date), F.lit(7))
    return F.floor((F.datediff(end_date, start_date) - days_until_first) / 7) + 1


def to_local_epoch_seconds(day: Column, seconds: Column) -> Column:
    """Convert a date and seconds since midnight to local epoch seconds, assuming 24-hour days."""
    return F.unix_date(day).cast("long") * SECONDS_PER_DAY + seconds


def from_local_epoch_seconds(epoch_seconds: Column) -> Column:
    """Convert the result of ``to_local_epoch_seconds`` to a ``TIMESTAMP_NTZ``."""
    return make_local_timestamp(F.lit("1970-01-01"), epoch_seconds)


def date_literal(day: date | str) -> Column:
    """Create a literal date column from a date or an ISO date string."""
    return F.lit(date.fromisoformat(str(day)).isoformat()).cast("date")


def period(day: Column, cutoff: date | str) -> Column:
    """Label dates up to and including the cutoff as ``before`` and later dates as ``after``."""
    return F.when(day <= date_literal(cutoff), "before").when(day.isNotNull(), "after")
