SELECT created_by_user_id, strftime(session_date, '%d-%m-%Y') AS session_date,
    coalesce(regexp_replace(lead_source, '^(nan|None|NaT|inf|-inf)$', ''), '') AS lead_source,
    is_absent::INT AS is_absent, coalesce(category_type, 'CSR') AS category_type
FROM (FROM patient_session WHERE session_date::DATE BETWEEN '2024-06-01' AND '2025-06-15')
LEFT JOIN ({{screened_patients}}) USING (patient_id)
LEFT JOIN patient_csr_terms ON patientid = patient_id
