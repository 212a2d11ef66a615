SELECT patient_id, max(diagnosis_name) AS diagnosis_name, max(assessment_name) AS assessment_name,
    count(DISTINCT diagnosis_name) AS distinct_diagnoses
FROM patient_provision_diagnosis_treatment
WHERE patient_id IS NOT NULL
GROUP BY ALL
