"""Compact timestamps (``yyyyMMddHHmmssSSS``), latency and time keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of a compact timestamp, and the prefix lengths of the time keys
# taken from a request id.
COMPACT_LEN = 17
KEY_LENGTHS = {"request": 18, "minute": 12, "hour": 10, "day": 8, "month": 6}


def compact_timestamp(text: Column) -> Column:
    """Parse the first 17 characters of ``text`` as a UTC ``yyyyMMddHHmmssSSS`` time.

    Returns null unless those characters are 17 digits forming a real time
    (month 13, 30 February or hour 24 give null).  A dot and a ``Z`` are
    inserted because the pattern without separators does not parse adjacent
    fractional digits; the ``Z`` fixes the zone to UTC independently of the
    session.
    """
    head = F.substring(text, 1, COMPACT_LEN)
    stamp = F.concat(F.substring(head, 1, 14), F.lit("."), F.substring(head, 15, 3), F.lit("Z"))
    return F.when(
        head.rlike("^[0-9]{17}$"),
        F.try_to_timestamp(stamp, F.lit("yyyyMMddHHmmss.SSSX")),
    )


def is_compact_time(text: Column) -> Column:
    """True when ``text`` is exactly 17 digits forming a real time."""
    return F.coalesce(
        (F.length(text) == COMPACT_LEN) & compact_timestamp(text).isNotNull(), F.lit(False)
    )


def latency_ms(start_ts: Column, end_ts: Column) -> Column:
    """End minus start in milliseconds; negative values are kept."""
    return F.unix_millis(end_ts) - F.unix_millis(start_ts)


def time_key(request_id: Column, grain: str) -> Column:
    """Prefix of the request id naming its request, minute, hour, day or month."""
    return F.substring(request_id, 1, KEY_LENGTHS[grain])
