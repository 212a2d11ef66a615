WITH pointers (table_name, column_name, kind, all_values) AS (
    SELECT 'patient_rpp_registration', 'patient_id', 'patient', list(patient_id::VARCHAR) FROM patient_rpp_registration
    UNION ALL SELECT 'patient_appointment', 'patient_id', 'patient', list(patient_id) FROM patient_appointment
    UNION ALL SELECT 'patient_csr_terms', 'patientid', 'patient', list(patientid) FROM patient_csr_terms
    UNION ALL SELECT 'patient_prescription', 'patient_id', 'patient', list(patient_id) FROM patient_prescription
    UNION ALL SELECT 'patient_provision_diagnosis_treatment', 'patient_id', 'patient', list(patient_id)
        FROM patient_provision_diagnosis_treatment
    UNION ALL SELECT 'patient_session', 'patient_id', 'patient', list(patient_id) FROM patient_session
    UNION ALL SELECT 'patient_feedback', 'patient_id', 'patient', list(patient_id) FROM patient_feedback
    UNION ALL SELECT 'patient_appointment', 'patient_rpp_id', 'plan number', list(patient_rpp_id)
        FROM patient_appointment
    UNION ALL SELECT 'patient_rpp_assignment', 'patient_rpp_id', 'plan number', list(patient_rpp_id)
        FROM patient_rpp_assignment
    UNION ALL SELECT 'patient_csr_terms', 'rppobjectid', 'plan', list(rppobjectid) FROM patient_csr_terms
    UNION ALL SELECT 'patient_csr_terms', 'appointmentobjectid', 'appointment', list(appointmentobjectid)
        FROM patient_csr_terms
),
targets (kind, target) AS (
    SELECT 'patient', patient_id::VARCHAR FROM patient_registration
    UNION SELECT 'plan number', patient_rpp_id FROM patient_rpp_registration
    UNION SELECT 'plan', _id FROM patient_rpp_registration
    UNION SELECT 'appointment', _id FROM patient_appointment
),
orphans AS (
    SELECT table_name, column_name, count(value) AS orphan_rows, count(DISTINCT value) AS orphan_keys
    FROM (SELECT table_name, column_name, kind, unnest(all_values) AS value FROM pointers) p
    ANTI JOIN targets t ON t.kind = p.kind AND target = value
    GROUP BY ALL
)
SELECT table_name, column_name, coalesce(len(all_values), 0) AS row_count,
    row_count - coalesce(list_count(all_values), 0) AS null_rows,
    coalesce(orphan_rows, 0) AS orphan_rows, coalesce(orphan_keys, 0) AS orphan_keys
FROM pointers LEFT JOIN orphans USING (table_name, column_name)
