"""Column expressions shared by every job."""

from chargepulse.functions.json_fields import decoded_fields, is_notice_service, json_struct
from chargepulse.functions.measures import (
    failure_count,
    recognised_fee,
    success_flag,
    success_rate,
    success_rate_truncated,
)
from chargepulse.functions.timefmt import compact_timestamp, is_compact_time, latency_ms, time_key

__all__ = [
    "compact_timestamp",
    "decoded_fields",
    "failure_count",
    "is_compact_time",
    "is_notice_service",
    "json_struct",
    "latency_ms",
    "recognised_fee",
    "success_flag",
    "success_rate",
    "success_rate_truncated",
    "time_key",
]
