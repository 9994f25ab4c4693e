-- Patients whose list of colours over the midnights so far is shared by fewer than 5 patients of the snapshot.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY committed_ts, batch_id) AS rn
                 FROM audit_history) a WHERE rn = 1),
moments AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2024-02-27 00:00:00+00', TIMESTAMPTZ '2024-03-04 00:00:00+00', INTERVAL 1 DAY)) AS as_of),
states AS (
  SELECT * FROM (SELECT as_of, patient_id, favorite_color,
                        row_number() OVER (PARTITION BY as_of, patient_id ORDER BY ingest_ts DESC, record_id DESC) AS k
                 FROM moments, c WHERE ingest_ts <= as_of) t WHERE k = 1),
-- Snapshots without the patient leave no entry, so each entry names its moment.
sequences AS (
  SELECT as_of, patient_id,
         list({'at': as_of, 'color': favorite_color}) OVER (PARTITION BY patient_id ORDER BY as_of) AS seen
  FROM states),
counted AS (SELECT *, count(*) OVER (PARTITION BY as_of, seen) AS sharing FROM sequences)
SELECT patient_id, max(sharing) FILTER (as_of = TIMESTAMPTZ '2024-03-04 00:00:00+00') AS sharing,
       min(as_of) FILTER (sharing < 5) AS linkable_since
FROM counted GROUP BY patient_id
HAVING max(sharing) FILTER (as_of = TIMESTAMPTZ '2024-03-04 00:00:00+00') < 5
