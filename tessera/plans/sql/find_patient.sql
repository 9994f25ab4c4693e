-- The registry row of one exact identity.
SELECT name, dob, patient_id FROM patient_registry
WHERE name = 'Quorra Vendelmast' AND dob = DATE '1958-11-23'
