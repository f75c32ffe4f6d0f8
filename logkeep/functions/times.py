"""UTC date and time arithmetic that is independent of the session time zone."""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def yesterday(as_of: datetime) -> date:
    """Return the last complete UTC day before ``as_of``."""
    return as_utc(as_of).date() - timedelta(1)


def expand_days(days: Collection[date], before: int = 0, after: int = 0) -> list[date]:
    """Return ``days`` plus the given number of days ``before`` and ``after`` each, sorted and deduplicated."""
    ordinals = {
        day.toordinal() + offset for day in days for offset in range(-before, after + 1)
    }
    return [
        date.fromordinal(ordinal)
        for ordinal in sorted(ordinals)
        if 1 <= ordinal <= date.max.toordinal()
    ]


def months_of(days: Collection[date]) -> set[int]:
    """Return the distinct months of ``days`` as yyyyMM integers."""
    return {day.year * 100 + day.month for day in days}


def timestamp_literal(dt: datetime) -> Column:
    """Return a UTC timestamp literal for ``dt``."""
    return F.lit(as_utc(dt))


def period_no(time: str, seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``time``, counted from the Unix epoch."""
    return F.expr(_period_index_sql(time, seconds))


def period_start(time: str, seconds: int) -> Column:
    """Round ``time`` down to a multiple of ``seconds``."""
    return F.expr(f"timestamp_seconds({_period_index_sql(time, seconds)} * {seconds})")


def utc_day(time: str = "event_time") -> Column:
    """Return the UTC date of ``time``."""
    return F.expr(_utc_day_sql(time))


def month_no(day: str) -> Column:
    """Return the month of ``day`` as a yyyyMM integer."""
    return F.expr(f"year({day}) * 100 + month({day})")


def utc_month(time: str = "event_time") -> Column:
    """Return the UTC month of ``time`` as a yyyyMM integer."""
    return month_no(_utc_day_sql(time))


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.expr(f"unix_seconds({end}) - unix_seconds({start})")


def load_day(run_time: str, offset_s: str) -> Column:
    """Return the date a run loads into the change history: the UTC day before ``run_time`` plus ``offset_s``."""
    return utc_day(f"timestamp_seconds(unix_seconds({run_time}) + {offset_s} - {DAY})")


def is_midnight() -> Column:
    """Whether ``event_time`` is exactly 00:00:00 UTC."""
    return F.expr(f"unix_seconds(event_time) % {DAY} = 0")


def until_day(last: date) -> Column:
    """Whether ``event_time`` falls on or before ``last``. This and the next three predicates push down to Parquet."""
    return F.expr(_until_sql(last))


def between_days(first: date, last: date) -> Column:
    """Whether ``event_time`` falls on a day from ``first`` to ``last``, inclusive."""
    return F.expr(_between_sql(first, last))


def on_days(days: Collection[date]) -> Column:
    """Whether ``event_time`` falls on one of ``days``."""
    ordinals = {day.toordinal() for day in days}
    range_starts = sorted({day for day in days if day.toordinal() - 1 not in ordinals})
    range_ends = sorted({day for day in days if day.toordinal() + 1 not in ordinals})
    return F.expr(" OR ".join(map(_between_sql, range_starts, range_ends)) or "false")


def on_other_days(days: Collection[date]) -> Column:
    """Whether ``event_time`` is null or falls outside ``days``."""
    return F.isnull("event_time") | ~on_days(days)


def utc_from_digits(text: str, *positions: int) -> Column:
    """Parse a UTC timestamp from the digits of ``text``, or return null if it is invalid.

    ``positions`` are the 1-based start positions of the year (four digits) and of the month, day, hour, minute
    and, optionally, second (two digits each).
    """
    year = f"try_cast(substr({text}, {positions[0]}, 4) AS INT)"
    two_digit_fields = [
        f"try_cast(substr({text}, {position}, 2) AS INT)" for position in positions[1:]
    ]
    month, day, hour, minute, second = [*two_digit_fields, "0"][:5]
    timestamp_sql = (
        f"try_make_timestamp({year}, {month}, {day}, {hour}, {minute}, {second}, 'UTC')"
    )
    return F.expr(f"IF({year} > 0 AND {second} < 60, {timestamp_sql}, NULL)")


def _period_index_sql(time: str, seconds: int) -> str:
    return f"floor(unix_seconds({time}) / {seconds})"


def _utc_day_sql(time: str) -> str:
    return f"date_from_unix_date(CAST({_period_index_sql(time, DAY)} AS INT))"


def _until_sql(last: date) -> str:
    return f"event_time <= TIMESTAMP '{last} 23:59:59.999999Z'"


def _between_sql(first: date, last: date) -> str:
    return f"event_time >= TIMESTAMP '{first} 00:00:00Z' AND {_until_sql(last)}"
