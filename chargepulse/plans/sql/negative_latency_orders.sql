SELECT topic, "partition", "offset", request_id, province, latency_ms FROM facts WHERE latency_ms < 0
