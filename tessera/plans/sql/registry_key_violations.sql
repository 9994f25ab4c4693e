-- Identities occurring more than once across the registry and the import rows.
WITH r AS (
  SELECT name, dob, patient_id FROM patient_registry
  UNION ALL SELECT name, dob, patient_id FROM registry_imports WHERE name IS NOT NULL AND dob IS NOT NULL)
SELECT name, dob, count(*) AS rows, count(DISTINCT patient_id) AS ids FROM r
GROUP BY name, dob HAVING count(*) > 1
