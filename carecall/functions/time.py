"""Calendar expressions that do not depend on the session time zone.

Instants are turned into business dates and programme weeks with integer
arithmetic on epoch microseconds, so the result is the same whatever
``spark.sql.session.timeZone`` a cluster runs with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from carecall.config import DEFAULT_CONFIG, OutreachConfig

_DAY_US = 86_400 * 1_000_000
_HOUR_US = 3_600 * 1_000_000


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def epoch_micros(instant: dt.datetime) -> int:
    """Epoch microseconds of a naive UTC datetime."""
    return int((instant - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000


def business_date(ts: Column | str, offset_seconds: int = DEFAULT_CONFIG.business_offset_seconds) -> Column:
    """Calendar date of an instant in the business zone (UTC+01:00 by default)."""
    us = F.unix_micros(_c(ts)) + F.lit(offset_seconds * 1_000_000)
    return F.date_from_unix_date(F.floor(us / F.lit(_DAY_US)).cast("int"))


def flip_instant(day: Column | str, hour_utc: int = DEFAULT_CONFIG.flip_hour_utc) -> Column:
    """The instant the afternoon retry run starts on a business date: that date at ``hour_utc`` UTC."""
    secs = F.unix_date(_c(day)).cast("long") * F.lit(86_400) + F.lit(hour_utc * 3_600)
    return F.timestamp_seconds(secs)


def hour_start_utc(ts: Column | str) -> Column:
    """The instant truncated to the whole UTC hour."""
    us = F.floor(F.unix_micros(_c(ts)) / F.lit(_HOUR_US)) * F.lit(_HOUR_US)
    return F.timestamp_micros(us.cast("long"))


def program_week_of_date(day: Column | str, config: OutreachConfig = DEFAULT_CONFIG) -> Column:
    """1 + whole weeks from the first programme Monday to a date (a run date's week)."""
    days = F.datediff(_c(day), F.lit(config.first_monday))
    return (F.lit(1) + F.floor(days / F.lit(7))).cast("int")


def program_week_of_instant(ts: Column | str, config: OutreachConfig = DEFAULT_CONFIG) -> Column:
    """Programme week w with start_w < ts <= end_w; null outside weeks 1..n_weeks.

    Week 1 starts at ``config.week1_start_utc`` and every week lasts seven
    days, so an instant exactly on a boundary belongs to the earlier week.
    """
    anchor = epoch_micros(config.week1_start_utc)
    week_us = 7 * _DAY_US
    w = F.ceil((F.unix_micros(_c(ts)) - F.lit(anchor)) / F.lit(week_us)).cast("int")
    return F.when((w >= 1) & (w <= config.n_weeks), w)
