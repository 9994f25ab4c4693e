-- First colour per patient in record order.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY committed_ts, batch_id) AS rn
                 FROM audit_history) a WHERE rn = 1)
SELECT patient_id, favorite_color
FROM (SELECT patient_id, favorite_color,
             row_number() OVER (PARTITION BY patient_id ORDER BY ingest_ts, record_id) AS k
      FROM c) t
WHERE k = 1
