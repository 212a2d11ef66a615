SELECT patient_rpp_id, assigned_to_role_name AS role, assigned_to_name AS name, date_created AS assigned_at
FROM patient_rpp_assignment
WHERE role IN ('Psychologist', 'Psychiatrist', 'Counsellor')
