SELECT topic, "partition", "offset", parsed, service_name, result_code, charge_fee, request_id, notify_time, province_code FROM msg
