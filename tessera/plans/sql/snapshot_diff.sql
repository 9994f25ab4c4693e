-- Patients present at t2 who were absent at t1 or whose colour differs (null-safe).
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY committed_ts, batch_id) AS rn
                 FROM audit_history) a WHERE rn = 1),
s1 AS (
  SELECT patient_id, favorite_color FROM (
    SELECT patient_id, favorite_color,
           row_number() OVER (PARTITION BY patient_id ORDER BY ingest_ts DESC, record_id DESC) AS k
    FROM c WHERE ingest_ts <= TIMESTAMPTZ '2024-02-29 00:00:00+00') t WHERE k = 1),
s2 AS (
  SELECT patient_id, favorite_color FROM (
    SELECT patient_id, favorite_color,
           row_number() OVER (PARTITION BY patient_id ORDER BY ingest_ts DESC, record_id DESC) AS k
    FROM c WHERE ingest_ts <= TIMESTAMPTZ '2024-03-03 00:00:00+00') t WHERE k = 1)
SELECT s2.patient_id, s1.patient_id IS NOT NULL AS existed_before,
       s1.favorite_color AS color_before, s2.favorite_color AS color_after
FROM s2 LEFT JOIN s1 ON s1.patient_id = s2.patient_id
WHERE s1.patient_id IS NULL OR s1.favorite_color IS DISTINCT FROM s2.favorite_color
