"""Market clock: New York regular session, time to close and next open."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from equilens.functions.columns import NY_TZ

OPEN_MINUTE = 9 * 60 + 30
CLOSE_MINUTE = 16 * 60


def market_session(ts: Column) -> list[Column]:
    """``is_open``, ``minutes_to_close`` and ``next_open`` (UTC) for instants ``ts``.

    Open Monday to Friday, 09:30 to 16:00 New York inclusive, no holidays.
    """
    local = F.from_utc_timestamp(ts, NY_TZ)
    day = F.to_date(local)
    midnight = F.date_trunc("day", local)
    minutes = (F.unix_micros(local) - F.unix_micros(midnight)) / 60_000_000.0
    weekday = F.weekday(day)  # Monday 0
    is_weekday = weekday < 5
    is_open = is_weekday & (minutes >= OPEN_MINUTE) & (minutes <= CLOSE_MINUTE)
    to_close = F.when(is_open, F.lit(float(CLOSE_MINUTE)) - minutes)
    # Next weekday after ``day``: Friday jumps 3 days, Saturday 2, else 1.
    next_weekday = F.date_add(day, F.when(weekday == 4, 3).when(weekday == 5, 2).otherwise(1))
    open_day = F.when(is_weekday & (minutes < OPEN_MINUTE), day).otherwise(next_weekday)
    open_local = F.make_timestamp_ntz(F.year(open_day), F.month(open_day), F.dayofmonth(open_day), F.lit(9), F.lit(30), F.lit(0))
    next_open = F.to_utc_timestamp(open_local.cast("timestamp"), NY_TZ)
    return [is_open.alias("is_open"), to_close.alias("minutes_to_close"), next_open.alias("next_open")]
