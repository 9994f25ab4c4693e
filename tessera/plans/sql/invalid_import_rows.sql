-- Import rows that cannot be loaded, with the first reason that applies.
SELECT import_id, reason FROM (
  SELECT import_id,
         CASE WHEN name IS NULL THEN 'missing_name'
              WHEN dob IS NULL THEN 'missing_dob'
              WHEN patient_id IS NULL THEN 'missing_patient_id'
              WHEN NOT regexp_full_match(patient_id,
                   '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')
                THEN 'invalid_patient_id' END AS reason
  FROM registry_imports) t
WHERE reason IS NOT NULL
