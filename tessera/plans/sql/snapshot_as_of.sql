-- Each patient's latest record with ingest_ts at or before 2024-03-01 00:00:00 UTC.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY committed_ts, batch_id) AS rn
                 FROM audit_history) a WHERE rn = 1)
SELECT patient_id, favorite_color
FROM (SELECT patient_id, favorite_color,
             row_number() OVER (PARTITION BY patient_id ORDER BY ingest_ts DESC, record_id DESC) AS k
      FROM c WHERE ingest_ts <= TIMESTAMPTZ '2024-03-01 00:00:00+00') t
WHERE k = 1
