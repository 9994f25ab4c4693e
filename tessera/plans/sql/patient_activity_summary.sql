-- Per patient: first and last ingest time, records and distinct non-null colours.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY committed_ts, batch_id) AS rn
                 FROM audit_history) a WHERE rn = 1)
SELECT patient_id, min(ingest_ts) AS first_ts, max(ingest_ts) AS last_ts, count(*) AS records,
       count(DISTINCT favorite_color) AS colors
FROM c GROUP BY patient_id
