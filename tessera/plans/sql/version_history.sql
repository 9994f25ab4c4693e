-- A version opens at the first record and at each colour change (null-safe); valid_to is the next opening.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY committed_ts, batch_id) AS rn
                 FROM audit_history) a WHERE rn = 1),
v AS (
  SELECT patient_id, favorite_color, ingest_ts, record_id,
         row_number() OVER w AS k, lag(favorite_color) OVER w AS prev
  FROM c WINDOW w AS (PARTITION BY patient_id ORDER BY ingest_ts, record_id))
SELECT patient_id, favorite_color, ingest_ts AS valid_from,
       lead(ingest_ts) OVER (PARTITION BY patient_id ORDER BY ingest_ts, record_id) AS valid_to
FROM v
WHERE k = 1 OR favorite_color IS DISTINCT FROM prev
