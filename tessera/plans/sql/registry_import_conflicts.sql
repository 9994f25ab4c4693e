-- Accepted import rows naming a stored identity with a different ID.
SELECT i.import_id, i.name, i.dob, r.patient_id AS stored_patient_id,
       lower(i.patient_id) AS imported_patient_id, i.source_system
FROM registry_imports i JOIN patient_registry r ON r.name = i.name AND r.dob = i.dob
WHERE i.patient_id IS NOT NULL
  AND regexp_full_match(i.patient_id, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')
  AND lower(i.patient_id) <> r.patient_id
