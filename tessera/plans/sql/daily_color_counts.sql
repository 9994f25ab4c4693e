-- Patients per colour in the snapshot at each midnight from 2024-02-27 to 2024-03-04 (UTC).
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY committed_ts, batch_id) AS rn
                 FROM audit_history) a WHERE rn = 1),
m AS (
  SELECT TIMESTAMPTZ '2024-02-27 00:00:00+00' + INTERVAL (d) DAY AS as_of FROM range(7) r(d)),
s AS (
  SELECT m.as_of, c.patient_id, c.favorite_color,
         row_number() OVER (PARTITION BY m.as_of, c.patient_id ORDER BY c.ingest_ts DESC, c.record_id DESC) AS k
  FROM m JOIN c ON c.ingest_ts <= m.as_of)
SELECT as_of, favorite_color, count(*) AS patients FROM s WHERE k = 1 GROUP BY as_of, favorite_color
