-- Compacted records carrying the registry ID of 'Quorra Vendelmast', 1958-11-23.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY committed_ts, batch_id) AS rn
                 FROM audit_history) a WHERE rn = 1)
SELECT record_id, ingest_ts, name, dob, favorite_color, batch_id, committed_ts AS first_committed_ts
FROM c
WHERE patient_id IN (SELECT patient_id FROM patient_registry
                     WHERE name = 'Quorra Vendelmast' AND dob = DATE '1958-11-23')
