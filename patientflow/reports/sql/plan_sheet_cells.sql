SELECT _id AS plan_id, coalesce(regexp_replace(patient_name, '^(nan|None|NaT|inf|-inf)$', ''), '') AS patient_name,
    coalesce(
        '''' || if(regexp_full_match(mobile_number, ' *[+-]?[0-9]+ *'), try_cast(mobile_number AS BIGINT), NULL), ''
    ) AS mobile_number,
    coalesce('''' || patient_ref_id, '') AS patient_ref_id, hosp_id, assigned_to, counsellor_user_id,
    coalesce(strftime(enrollment_date, '%d-%m-%Y'), '') AS enrollment_date,
    coalesce(strftime(due_date, '%d-%m-%Y'), '') AS due_date,
    coalesce(regexp_replace(package_name, '^(nan|None|NaT|inf|-inf)$', ''), '') AS package_name,
    try_cast(round_even(p.amount, 0) AS BIGINT) AS amount
FROM patient_rpp_registration p LEFT JOIN patient_registration USING (patient_id)
