-- Stored public rows, with every patient of the audit store taking its latest colour.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY committed_ts, batch_id) AS rn
                 FROM audit_history) a WHERE rn = 1),
latest AS (
  SELECT patient_id, favorite_color
  FROM (SELECT patient_id, favorite_color,
               row_number() OVER (PARTITION BY patient_id ORDER BY ingest_ts DESC, record_id DESC) AS k
        FROM c) t WHERE k = 1)
SELECT patient_id, favorite_color FROM latest
UNION ALL
SELECT p.patient_id, p.favorite_color FROM public_records p
WHERE p.patient_id NOT IN (SELECT patient_id FROM latest)
