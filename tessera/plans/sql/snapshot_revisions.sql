-- For each midnight: patients whose colour then, from records committed by then, differs from their colour now.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY committed_ts, batch_id) AS rn
                 FROM audit_history) a WHERE rn = 1),
moments AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2024-02-27 00:00:00+00', TIMESTAMPTZ '2024-03-04 00:00:00+00', INTERVAL 1 DAY)) AS as_of),
now_state AS (
  SELECT * FROM (SELECT as_of, patient_id, favorite_color,
                        row_number() OVER (PARTITION BY as_of, patient_id ORDER BY ingest_ts DESC, record_id DESC) AS k
                 FROM moments, c WHERE ingest_ts <= as_of) t WHERE k = 1),
then_state AS (
  SELECT * FROM (SELECT as_of, patient_id, favorite_color,
                        row_number() OVER (PARTITION BY as_of, patient_id ORDER BY ingest_ts DESC, record_id DESC) AS k
                 FROM moments, c WHERE ingest_ts <= as_of AND committed_ts <= as_of) t WHERE k = 1)
SELECT n.as_of, n.patient_id, t.patient_id IS NOT NULL AS known_then, t.favorite_color AS color_then, n.favorite_color AS color_now
FROM now_state n LEFT JOIN then_state t ON t.as_of = n.as_of AND t.patient_id = n.patient_id
WHERE t.patient_id IS NULL OR t.favorite_color IS DISTINCT FROM n.favorite_color
