-- Per batch: patients whose row in the public table is new after it or has another colour than before it.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY committed_ts, batch_id) AS rn
                 FROM audit_history) a WHERE rn = 1),
steps AS (SELECT DISTINCT patient_id, batch_id FROM c),
states AS (
  SELECT * FROM (SELECT s.patient_id, s.batch_id, c.favorite_color,
                        row_number() OVER (PARTITION BY s.patient_id, s.batch_id ORDER BY c.ingest_ts DESC, c.record_id DESC) AS k
                 FROM steps s JOIN c ON c.patient_id = s.patient_id AND c.batch_id <= s.batch_id) t WHERE k = 1),
changes AS (
  SELECT *, lag(favorite_color) OVER w AS previous_color, row_number() OVER w AS n FROM states
  WINDOW w AS (PARTITION BY patient_id ORDER BY batch_id))
SELECT batch_id, patient_id, CASE WHEN n = 1 THEN 'insert' ELSE 'update' END AS change, favorite_color, previous_color
FROM changes WHERE n = 1 OR favorite_color IS DISTINCT FROM previous_color
