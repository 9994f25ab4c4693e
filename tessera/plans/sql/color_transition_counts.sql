-- Transitions between consecutive versions of a patient, counted per (from, to) colour pair.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY committed_ts, batch_id) AS rn
                 FROM audit_history) a WHERE rn = 1),
v AS (
  SELECT patient_id, favorite_color, ingest_ts, record_id,
         row_number() OVER w AS k, lag(favorite_color) OVER w AS prev
  FROM c WINDOW w AS (PARTITION BY patient_id ORDER BY ingest_ts, record_id)),
o AS (
  SELECT patient_id, favorite_color, ingest_ts, record_id FROM v
  WHERE k = 1 OR favorite_color IS DISTINCT FROM prev),
t AS (
  SELECT lag(favorite_color) OVER w AS from_color, favorite_color AS to_color,
         row_number() OVER w AS k
  FROM o WINDOW w AS (PARTITION BY patient_id ORDER BY ingest_ts, record_id))
SELECT from_color, to_color, count(*) AS transitions FROM t WHERE k > 1 GROUP BY from_color, to_color
