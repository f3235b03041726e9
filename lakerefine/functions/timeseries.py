"""Time filters and UTC buckets that do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400


def as_utc(value: str | datetime | date) -> datetime:
    """A timezone-aware UTC datetime from text, a naive (UTC) or aware datetime, or a date."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, date) and not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def as_date(value: str | date) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(value)


def ts_literal(value) -> Column:
    return F.lit(as_utc(value)).cast("timestamp")


def in_lookback(ts: Column | str, as_of, lookback: timedelta,
                lower_inclusive: bool = False) -> Column:
    """``as_of - lookback < ts <= as_of`` (or ``<=`` below when inclusive).

    Both bounds are literals of the stored type, so the filter reaches the
    Parquet scan as a pushed predicate.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    upper = as_utc(as_of)
    lower = upper - lookback
    low = t >= F.lit(lower) if lower_inclusive else t > F.lit(lower)
    return low & (t <= F.lit(upper))


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Start of the UTC bucket of ``seconds`` that holds ``ts`` (epoch aligned)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(t)
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC."""
    t = F.col(ts) if isinstance(ts, str) else ts
    secs = F.unix_seconds(t)
    return F.date_from_unix_date(((secs - F.pmod(secs, F.lit(DAY))) / DAY).cast("int"))


def month_start(ts: Column | str) -> Column:
    """First day of the UTC month of ``ts``."""
    return F.trunc(utc_date(ts), "month")
