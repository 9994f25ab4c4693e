-- Compacted audit records with only ID, colour and record order.
SELECT patient_id, favorite_color, ingest_ts, record_id
FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY committed_ts, batch_id) AS rn
      FROM audit_history) a
WHERE rn = 1
