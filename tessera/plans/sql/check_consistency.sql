-- Orphan public IDs, unregistered audit IDs, missing public rows and stale public colours.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY committed_ts, batch_id) AS rn
                 FROM audit_history) a WHERE rn = 1),
latest AS (
  SELECT patient_id, favorite_color
  FROM (SELECT patient_id, favorite_color,
               row_number() OVER (PARTITION BY patient_id ORDER BY ingest_ts DESC, record_id DESC) AS k
        FROM c) t WHERE k = 1)
SELECT DISTINCT patient_id, 'orphan_public_id' AS violation FROM public_records
  WHERE patient_id NOT IN (SELECT patient_id FROM patient_registry)
UNION
SELECT DISTINCT patient_id, 'unregistered_audit_id' FROM c
  WHERE patient_id NOT IN (SELECT patient_id FROM patient_registry)
UNION
SELECT DISTINCT patient_id, 'missing_public_row' FROM c
  WHERE patient_id NOT IN (SELECT patient_id FROM public_records)
UNION
SELECT p.patient_id, 'stale_color' FROM public_records p JOIN latest l ON l.patient_id = p.patient_id
  WHERE p.favorite_color IS DISTINCT FROM l.favorite_color
