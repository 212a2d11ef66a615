WITH counts AS (
    SELECT 'patient_registration' AS name, count(*) AS total, count(COLUMNS(*)) FROM patient_registration
    UNION ALL BY NAME
    SELECT 'patient_rpp_registration' AS name, count(*) AS total, count(COLUMNS(*)) FROM patient_rpp_registration
    UNION ALL BY NAME
    SELECT 'patient_appointment' AS name, count(*) AS total, count(COLUMNS(*)) FROM patient_appointment
    UNION ALL BY NAME
    SELECT 'patient_rpp_assignment' AS name, count(*) AS total, count(COLUMNS(*)) FROM patient_rpp_assignment
    UNION ALL BY NAME
    SELECT 'patient_csr_terms' AS name, count(*) AS total, count(COLUMNS(*)) FROM patient_csr_terms
    UNION ALL BY NAME
    SELECT 'patient_prescription' AS name, count(*) AS total, count(COLUMNS(*)) FROM patient_prescription
    UNION ALL BY NAME
    SELECT 'patient_provision_diagnosis_treatment' AS name, count(*) AS total, count(COLUMNS(*))
    FROM patient_provision_diagnosis_treatment
    UNION ALL BY NAME
    SELECT 'patient_session' AS name, count(*) AS total, count(COLUMNS(*)) FROM patient_session
    UNION ALL BY NAME
    SELECT 'patient_feedback' AS name, count(*) AS total, count(COLUMNS(*)) FROM patient_feedback
)
SELECT name AS table_name, column_name, total AS row_count, total - filled AS null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (name, total)) INTO NAME column_name VALUE filled)
