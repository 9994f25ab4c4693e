-- Public rows joined to every registry identity holding the same ID.
SELECT p.patient_id, r.name, r.dob, p.favorite_color
FROM public_records p JOIN patient_registry r ON r.patient_id = p.patient_id
