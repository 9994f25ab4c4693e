-- Runs of offsets missing between stored offsets, per partition.
WITH o AS (SELECT DISTINCT (record_id % 65536)::INTEGER AS kafka_partition, record_id // 65536 AS kafka_offset
           FROM audit_history),
n AS (SELECT kafka_partition, kafka_offset,
             lead(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS nxt FROM o)
SELECT kafka_partition, kafka_offset + 1 AS first_missing, nxt - 1 AS last_missing,
       nxt - kafka_offset - 1 AS missing
FROM n WHERE nxt > kafka_offset + 1
