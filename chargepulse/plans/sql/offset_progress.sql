SELECT 'kpi-main' AS group_id, topic, "partition", max("offset") + 1 AS until_offset FROM recharge_messages GROUP BY topic, "partition"
