-- The registry plus new identities from accepted import rows, each with its smallest lower-cased ID.
SELECT name, dob, patient_id FROM patient_registry
UNION ALL
SELECT i.name, i.dob, min(lower(i.patient_id)) AS patient_id
FROM registry_imports i
WHERE i.name IS NOT NULL AND i.dob IS NOT NULL AND i.patient_id IS NOT NULL
  AND regexp_full_match(i.patient_id, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')
  AND NOT EXISTS (SELECT 1 FROM patient_registry r WHERE r.name = i.name AND r.dob = i.dob)
GROUP BY i.name, i.dob
