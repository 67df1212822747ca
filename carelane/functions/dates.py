"""UTC calendar columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def month_start(ts: Column) -> Column:
    """The first day of a timestamp's UTC calendar month."""
    return F.trunc(utc_date(ts), "month")


def in_month(ts: Column, first: dt.date) -> Column:
    """Whether a timestamp lies in the UTC month that begins with ``first``, as a range that a scan can push down."""
    following = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    start, end = (F.timestamp_micros(F.lit((day - dt.date(1970, 1, 1)).days * 86_400_000_000)) for day in (first, following))
    return (ts >= start) & (ts < end)
