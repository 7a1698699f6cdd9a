"""Date, month and billing cycle helpers. Timestamps are interpreted in UTC regardless of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadtally.functions import ColumnOrName

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``."""
    return format_month(utc_day(timestamp))


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def utc_midnight(day: date) -> datetime:
    """Return the start of a day in UTC. Comparing a raw timestamp column with it allows predicate pushdown."""
    return datetime.combine(day, time.min, timezone.utc)


def format_month(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def calendar_months_between(end_date: ColumnOrName, start_date: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start_date`` to ``end_date``, ignoring the day of the month."""
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )


def format_billing_cycle(day: ColumnOrName) -> Column:
    """Format the billing cycle containing a date, e.g. ``01.06.2023 - 30.06.2023``."""
    return F.date_format(F.last_day(day), "'01'.MM.yyyy - dd.MM.yyyy")


def billing_period(run_day: ColumnOrName, offset_days: ColumnOrName | int) -> Column:
    """Return the first day of the billing month, which is the month containing ``run_day`` minus ``offset_days``."""
    return F.trunc(F.date_sub(run_day, offset_days), "month")


def parse_day(text: ColumnOrName) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date from a string, returning null if it is missing or invalid."""
    return F.regexp_extract(text, r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )
