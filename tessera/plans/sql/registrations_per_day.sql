-- Registry rows per UTC day of registration.
SELECT (registered_ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS registrations
FROM patient_registry GROUP BY 1
