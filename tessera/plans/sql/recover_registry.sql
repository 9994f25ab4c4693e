-- The registry plus the identities that only the audit store knows, each with the ID and time of its first stored record.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY committed_ts, batch_id) AS rn
                 FROM audit_history) a WHERE rn = 1),
first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name, dob ORDER BY committed_ts, record_id) AS k FROM c) t WHERE k = 1)
SELECT name, dob, patient_id, registered_ts FROM patient_registry
UNION ALL
SELECT name, dob, patient_id, committed_ts FROM first
WHERE NOT EXISTS (SELECT 1 FROM patient_registry r WHERE r.name = first.name AND r.dob = first.dob)
