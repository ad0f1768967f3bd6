"""Time buckets in epoch milliseconds, computed from microsecond timestamps."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MS_PER_DAY = 86_400_000


def floor_ms(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long interval holding ``ts``, in epoch ms
    (time-zone independent).

    Intervals are aligned to the epoch and floored, so times before 1970 fall
    into the interval that starts at or before them.
    """
    if seconds <= 0:
        raise ValueError("interval length must be positive")
    col = F.col(ts) if isinstance(ts, str) else ts
    # unix_millis floors to the millisecond; all arithmetic stays in integers.
    ms = F.unix_millis(col)
    return ms - F.pmod(ms, F.lit(int(seconds) * 1000))


def floor_ms_of_ms(ms: Column, seconds: int) -> Column:
    """Floor an epoch-millisecond value to a ``seconds``-long interval."""
    width = F.lit(int(seconds) * 1000)
    return ms - F.pmod(ms, width)


def ts_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, truncated (not rounded)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(col)


def event_millis(time_text: Column | str) -> Column:
    """An event time sent as exactly 13 ASCII digits, read as epoch ms; else null."""
    t = F.col(time_text) if isinstance(time_text, str) else time_text
    ok = (F.length(t) == 13) & t.rlike("^[0-9]{13}")
    return F.when(ok, t.cast("bigint"))


def utc_digits(ts: Column | str, digits: int) -> Column:
    """UTC wall time as the first ``digits`` of yyyyMMddHHmmss, whatever the session time zone.

    Seconds are added to a zone-free epoch, so no local clock change can shift an hour.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(col))
    return F.substring(F.translate(wall.cast("string"), "-: ", ""), 1, digits)
