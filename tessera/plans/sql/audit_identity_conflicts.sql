-- Identities whose compacted audit rows carry more than one patient ID.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY committed_ts, batch_id) AS rn
                 FROM audit_history) a WHERE rn = 1)
SELECT name, dob, count(DISTINCT patient_id) AS patient_ids, min(patient_id) AS first_patient_id,
       max(patient_id) AS last_patient_id, count(*) AS records
FROM c GROUP BY name, dob HAVING count(DISTINCT patient_id) > 1
