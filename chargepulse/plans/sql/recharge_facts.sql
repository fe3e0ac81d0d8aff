SELECT topic, "partition", "offset", request_id, request_key, minute_key, hour_key, day_key, request_ts, notify_ts, latency_ms, is_success, fee, province_code, province FROM facts
