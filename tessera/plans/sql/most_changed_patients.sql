-- The ten patients with the most versions; ties to the smaller patient_id.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY committed_ts, batch_id) AS rn
                 FROM audit_history) a WHERE rn = 1),
v AS (
  SELECT patient_id, favorite_color,
         row_number() OVER w AS k, lag(favorite_color) OVER w AS prev
  FROM c WINDOW w AS (PARTITION BY patient_id ORDER BY ingest_ts, record_id))
SELECT patient_id, count(*) AS versions FROM v
WHERE k = 1 OR favorite_color IS DISTINCT FROM prev
GROUP BY patient_id ORDER BY versions DESC, patient_id LIMIT 10
