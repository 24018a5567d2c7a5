"""Calendar and ISO 8601 expressions, all independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups: year, date separator, month, day, hour, minute, second, fraction, zone.
_ISO_TIMESTAMP = (
    r"\A(\d{4})(-?)(\d\d)\2(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
    r"(Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?)?\z"
)
# Groups: year, separator, week, day of the week, remaining text.
_WEEK_DATE = r"(?s)\A(\d{4})(-?)W(\d\d)\2([1-7])(.*)"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store it."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    return F.lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a full ISO 8601 date with optional time and offset into UTC. Return null for any other input.

    A plain cast would accept a bare year and drop the offset. ISO week dates are supported.
    """
    # Bind the converted text to a lambda variable so its expression is not inlined everywhere the parser uses it.
    week_date_timestamp = F.transform(
        F.array(_convert_week_date(text)), _parse_calendar_timestamp
    )[0]
    return F.when(text.contains("W"), week_date_timestamp).otherwise(
        _parse_calendar_timestamp(text)
    )


def _convert_week_date(text: Column) -> Column:
    """Replace a leading ISO week date with a calendar date. Return null if it is missing or invalid for its year."""
    year, week, weekday = (
        F.regexp_extract(text, _WEEK_DATE, group).try_cast("int") for group in (1, 3, 4)
    )
    day = F.date_add(
        week_start(F.make_date(year, F.lit(1), F.lit(4))), 7 * (week - 1) + weekday - 1
    )
    return F.when(
        F.weekofyear(day) == week,
        F.concat(day.cast("string"), F.regexp_extract(text, _WEEK_DATE, 5)),
    )


def _parse_calendar_timestamp(text: Column) -> Column:
    normalised_text = F.rtrim(
        F.regexp_replace(text, _ISO_TIMESTAMP, "$1-$3-$4 $5:$6:$7.$8"), F.lit(" :.")
    )
    offset_text = F.translate(F.regexp_extract(text, _ISO_TIMESTAMP, 9), "Z:", "")
    hhmm = F.rpad(offset_text, len("+hhmm"), "0").try_cast("int")
    offset = F.make_dt_interval(hours=(hhmm / 100).cast("int"), mins=hhmm % 100)
    local_timestamp = F.when(
        text.rlike(_ISO_TIMESTAMP), normalised_text.try_cast("timestamp_ntz")
    )
    return F.when(text.endswith("+00:00"), local_timestamp).otherwise(
        local_timestamp - offset
    )


def iso_text(timestamp: Column) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS+00:00``, adding six fractional digits only if the fraction is non-zero."""
    parts = F.split(F.translate(timestamp.cast("string"), " ", "T"), r"\.")
    return F.concat(
        parts[0],
        F.concat_ws(".", F.lit(""), F.rpad(F.get(parts, 1), 6, "0")),
        F.lit("+00:00"),
    )


def day_of(timestamp: Column | str) -> Column:
    return F.to_date(timestamp)


def date_key(day: Column) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_weekend(day: Column) -> Column:
    return iso_weekday(day) >= 6


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given date."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed time from ``start`` to ``end``, in decimal seconds."""
    return (end - start).cast("decimal(20,6)")
