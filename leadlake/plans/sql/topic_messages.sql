-- Distinct messages of topics celue and xiuzheng, value as stored.
SELECT DISTINCT topic, msg_partition, msg_offset, msg_ts, value
FROM lead_messages
WHERE topic IN ('celue', 'xiuzheng')
