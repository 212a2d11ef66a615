WITH gone AS (SELECT patient_id FROM patient_registration WHERE patient_name ILIKE 'test%' OR patient_name ILIKE '%test'),
plans AS (SELECT *, (patient_id IN (FROM gone)) IS TRUE AS erased FROM patient_rpp_registration),
visits AS (SELECT *, (patient_id IN (FROM gone)) IS TRUE AS erased FROM patient_appointment),
retired AS (SELECT patient_rpp_id FROM plans WHERE erased EXCEPT SELECT patient_rpp_id FROM plans WHERE NOT erased),
marks (table_name, is_erased, is_unlinked) AS (
    SELECT 'patient_registration', patient_id IN (FROM gone), false FROM patient_registration
    UNION ALL SELECT 'patient_rpp_registration', erased, false FROM plans
    UNION ALL SELECT 'patient_appointment', erased, NOT erased AND patient_rpp_id IN (FROM retired) FROM visits
    UNION ALL SELECT 'patient_rpp_assignment', patient_rpp_id IN (FROM retired), false FROM patient_rpp_assignment
    UNION ALL SELECT 'patient_csr_terms', patientid IN (FROM gone) OR rppobjectid IN (SELECT _id FROM plans WHERE erased)
        OR appointmentobjectid IN (SELECT _id FROM visits WHERE erased), false FROM patient_csr_terms
    UNION ALL SELECT 'patient_prescription', patient_id IN (FROM gone), false FROM patient_prescription
    UNION ALL SELECT 'patient_provision_diagnosis_treatment', patient_id IN (FROM gone), false
        FROM patient_provision_diagnosis_treatment
    UNION ALL SELECT 'patient_session', patient_id IN (FROM gone), false FROM patient_session
    UNION ALL SELECT 'patient_feedback', patient_id IN (FROM gone), false FROM patient_feedback
),
names AS (
    SELECT 'patient_' || unnest(['registration', 'rpp_registration', 'appointment', 'rpp_assignment', 'csr_terms',
        'prescription', 'provision_diagnosis_treatment', 'session', 'feedback']) AS table_name
)
SELECT table_name, count(marks.table_name) AS rows_before, count(*) FILTER (is_erased) AS erased,
    count(*) FILTER (is_unlinked) AS unlinked, rows_before - erased AS rows_after
FROM names LEFT JOIN marks USING (table_name)
GROUP BY table_name
