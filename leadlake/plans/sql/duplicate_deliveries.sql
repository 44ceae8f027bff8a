-- Messages stored on two or more rows.
SELECT topic, msg_partition, msg_offset, count(*) AS n_copies
FROM lead_messages
GROUP BY topic, msg_partition, msg_offset
HAVING count(*) >= 2
