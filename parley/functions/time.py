"""Sending-time parsing and time arithmetic, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a sending time: date, 'T', time, optional fraction, then 'Z'
# or an explicit +HH:MM / -HH:MM offset.
SENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
UTC_SHAPE = r"Z$"
OFFSET_SHAPE = r"[+-]\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sent_time(c: Column | str) -> Column:
    """Text → timestamp cut to whole seconds; NULL for any other shape or an impossible date.

    The zone is always explicit in an accepted value, so the result does not depend
    on the session time zone. ``try_to_timestamp`` rejects impossible dates
    (2024-02-30) and hours like 24 instead of failing the query.
    """
    s = F.trim(_col(c))
    return F.date_trunc("second", F.when(s.rlike(SENT_TIME_SHAPE), F.try_to_timestamp(s)))


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds since the epoch."""
    return F.unix_seconds(_col(c))


def seconds_apart(a: Column | str, b: Column | str) -> Column:
    """Absolute difference in whole seconds; NULL if either side is NULL."""
    return F.abs(epoch_seconds(a) - epoch_seconds(b))


def utc_date(c: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds(c) / F.lit(86400)).cast("int"))


def utc_hour(c: Column | str) -> Column:
    """An instant truncated to its UTC hour."""
    secs = epoch_seconds(c)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))
