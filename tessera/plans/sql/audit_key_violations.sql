-- Records stored more than once, and whether copies differ beyond committed_ts.
SELECT record_id, count(*) AS copies,
       count(DISTINCT (ingest_ts, name, dob, favorite_color, patient_id, batch_id)) > 1 AS differing
FROM audit_history GROUP BY record_id HAVING count(*) > 1
