-- Registry IDs held by two or more identities.
SELECT patient_id, count(*) AS identities FROM patient_registry GROUP BY patient_id HAVING count(*) > 1
