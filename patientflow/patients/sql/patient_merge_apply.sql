WITH RECURSIVE duplicates AS ({{duplicate_patients}}),
chains (patient_id, reached) AS (
    SELECT patient_id, patient_id FROM patient_registration
    UNION ALL SELECT c.patient_id, duplicate_of FROM chains c JOIN duplicates d ON d.patient_id = reached
),
mapping AS (SELECT patient_id, min(reached) AS survivor FROM chains GROUP BY ALL),
records AS (
    SELECT survivor, count(*) AS records,
        arg_min(gender_name, patient_id) FILTER (gender_name <> '') AS gender_name,
        arg_min(lead_source, patient_id) FILTER (lead_source <> '') AS lead_source,
        arg_min(marketing_person_name, patient_id) FILTER (marketing_person_name <> '') AS marketing_person_name
    FROM patient_registration JOIN mapping USING (patient_id)
    GROUP BY survivor
),
links (kind, patient_id) AS (
    SELECT 'appointment', patient_id FROM patient_appointment
    UNION ALL SELECT 'plan', patient_id FROM patient_rpp_registration
    UNION ALL SELECT 'session', patient_id FROM patient_session
    UNION ALL SELECT 'other', patientid FROM patient_csr_terms
    UNION ALL SELECT 'other', patient_id FROM patient_prescription
    UNION ALL SELECT 'other', patient_id FROM patient_provision_diagnosis_treatment
    UNION ALL SELECT 'other', patient_id FROM patient_feedback
)
SELECT survivor AS patient_id, records, gender_name, lead_source, marketing_person_name,
    count(*) FILTER (kind = 'appointment') AS appointments, count(*) FILTER (kind = 'plan') AS plans,
    count(*) FILTER (kind = 'session') AS sessions, count(*) FILTER (l.patient_id <> survivor) AS moved_rows
FROM records LEFT JOIN (FROM links JOIN mapping USING (patient_id)) l USING (survivor)
GROUP BY survivor, records, gender_name, lead_source, marketing_person_name
