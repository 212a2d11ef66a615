SELECT patient_id, coalesce(regexp_replace(hosp_name, '^(nan|None|NaT|inf|-inf)$', ''), '') AS hosp_name,
    strftime(feedback_date, '%d-%m-%Y') AS feedback_date,
    coalesce(regexp_replace(lead_source, '^(nan|None|NaT|inf|-inf)$', ''), '') AS lead_source,
    is_absent::INT AS is_absent,
    if(regexp_full_match(updated_by_user_id, ' *[+-]?[0-9]+ *'), try_cast(updated_by_user_id AS BIGINT), NULL)
        AS updated_by_user_id,
    coalesce(category_type, 'CSR') AS category_type
FROM (FROM patient_feedback WHERE feedback_date::DATE BETWEEN '2024-06-01' AND '2025-06-15')
LEFT JOIN ({{screened_patients}}) USING (patient_id)
LEFT JOIN patient_csr_terms ON patientid = patient_id
