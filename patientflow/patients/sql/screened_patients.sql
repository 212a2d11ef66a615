-- Registrations with the outcome of every report's tests.
SELECT *,
    coalesce(NOT regexp_matches(lower(patient_name), '^test|test$'), false) AS name_ok,
    name_ok AND is_nvf_facility IS FALSE AS visits_ok,
    name_ok AND coalesce(lead_source, 'CSR') <> 'CSR' AS lapses_ok,
    lapses_ok AND (is_nvf_facility IS FALSE OR is_nvf_support_revoked IS TRUE OR paid_plans > 0) AS enrolments_ok,
    if(is_nvf_facility IS FALSE AND csr_entries = 0, 'Regular', 'CSR') AS category_type
FROM (
    SELECT *,
        (SELECT count(*) FROM patient_csr_terms WHERE patientid = r.patient_id) AS csr_entries,
        (
            SELECT count(*) FROM patient_rpp_registration p
            WHERE p.patient_id = r.patient_id AND lower(remark) IS DISTINCT FROM 'nvf'
        ) AS paid_plans
    FROM patient_registration r
)
