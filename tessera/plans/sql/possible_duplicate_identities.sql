-- Registry groups of one birth date and one normal name form holding two or more exact names.
WITH n AS (
  SELECT trim(regexp_replace(lower(nfc_normalize(name)), '\s+', ' ', 'g')) AS normal_name, name, dob, patient_id
  FROM patient_registry)
SELECT normal_name, dob, count(*) AS identities, count(DISTINCT patient_id) AS patient_ids
FROM n GROUP BY normal_name, dob HAVING count(DISTINCT name) >= 2
