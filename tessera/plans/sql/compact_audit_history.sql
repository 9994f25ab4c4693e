-- One row per record: the copy committed first, then the least batch_id.
SELECT record_id, ingest_ts, name, dob, favorite_color, patient_id, batch_id, committed_ts
FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY committed_ts, batch_id) AS rn
      FROM audit_history) a
WHERE rn = 1
