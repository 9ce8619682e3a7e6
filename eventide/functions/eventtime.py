"""Event-time columns: epoch seconds to timestamps, buckets and window ends.

Windows are aligned to the epoch and half-open, [start, end). Window ends are
reported in epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_ts(epoch_s: str | Column) -> Column:
    """TIMESTAMP of epoch seconds (epoch 0 is 1970-01-01 00:00:00 UTC)."""
    return F.timestamp_seconds(_col(epoch_s))


def bucket_index(epoch_s: str | Column, step_s: int) -> Column:
    """Index of the epoch-aligned bucket of width step_s holding epoch_s.

    The quotient of an exact multiple is computed in double precision, which
    is exact for event times (far below 2^53 seconds or milliseconds).
    """
    e = _col(epoch_s)
    return ((e - F.pmod(e, F.lit(step_s))) / F.lit(step_s)).cast("bigint")


def tumbling_end_ms(epoch_s: str | Column, size_s: int) -> Column:
    """Exclusive end, in epoch ms, of the tumbling window holding epoch_s."""
    return (bucket_index(epoch_s, size_s) + 1) * F.lit(size_s * 1000)


def utc_day(epoch_s: str | Column) -> Column:
    """UTC calendar day of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(bucket_index(epoch_s, SECONDS_PER_DAY).cast("int"))


def window_end_ms(window: str | Column) -> Column:
    """Epoch ms of the end of a `F.window` struct."""
    return F.unix_millis(_col(window).getField("end"))


def format_window_end(end_ms: str | Column, tz: str = "UTC") -> Column:
    """Window end as 'yyyy-MM-dd HH:mm:ss.S' wall time in zone tz."""
    ts = F.timestamp_millis(_col(end_ms))
    return F.date_format(F.from_utc_timestamp(ts, tz), "yyyy-MM-dd HH:mm:ss.S")
