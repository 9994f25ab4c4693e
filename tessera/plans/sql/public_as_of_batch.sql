-- Latest record per patient among compacted records stored in batches up to 150000.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY committed_ts, batch_id) AS rn
                 FROM audit_history) a WHERE rn = 1)
SELECT patient_id, favorite_color
FROM (SELECT patient_id, favorite_color,
             row_number() OVER (PARTITION BY patient_id ORDER BY ingest_ts DESC, record_id DESC) AS k
      FROM c WHERE batch_id <= 150000) t
WHERE k = 1
