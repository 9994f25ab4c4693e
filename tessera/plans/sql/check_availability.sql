-- Sends by outcome against the earliest commit of their record, with a 5 second limit.
WITH f AS (SELECT record_id, min(committed_ts) AS first_commit FROM audit_history GROUP BY record_id),
s AS (
  SELECT a.error IS NOT NULL AS failed, a.sent_ts, f.first_commit,
         (epoch_us(f.first_commit) - epoch_us(a.sent_ts)) AS delay_us
  FROM producer_acks a
  LEFT JOIN f ON a.error IS NULL AND f.record_id = a.kafka_offset * 65536 + a.kafka_partition),
t AS (
  SELECT CASE WHEN failed THEN 'failed' WHEN first_commit IS NULL THEN 'missing'
              WHEN delay_us <= 5000000 THEN 'on_time' ELSE 'late' END AS status,
         CASE WHEN NOT failed AND first_commit IS NOT NULL THEN trunc(delay_us / 1000)::BIGINT END AS delay_ms
  FROM s)
SELECT status, count(*) AS sends, max(delay_ms) AS max_delay_ms FROM t GROUP BY status
