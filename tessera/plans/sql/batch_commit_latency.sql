-- Per stored batch: distinct records, distinct commit times, first commit and the oldest record's wait.
SELECT batch_id, count(DISTINCT record_id) AS records, count(DISTINCT committed_ts) AS commits,
       min(committed_ts) AS first_committed_ts,
       trunc((epoch_us(min(committed_ts)) - epoch_us(min(ingest_ts))) / 1000)::BIGINT AS max_wait_ms
FROM audit_history GROUP BY batch_id
