WITH report AS (
    SELECT patient_id, gender_name, hosp_name, mobile_number, patient_name, lead_source, marketing_person_name,
        ({{staff_number}}) AS assigned_to, assigned_to_role_name, day AS opd_date, appointment_time_slot,
        if(is_repeat, 'OLD OPD', 'NEW OPD') AS opd_status, try_cast(round_even(amount, 0) AS BIGINT) AS amount,
        (
            SELECT ['No', 'Yes'][suggest_rpp::INT + 1] FROM patient_prescription
            WHERE patient_id = v.patient_id ORDER BY prescription_id LIMIT 1
        ) AS is_suggest_rpp
    FROM ({{winning_visits}}) v
)
SELECT coalesce(regexp_replace(COLUMNS(*)::VARCHAR, '^(nan|None|NaT)$', ''), '') FROM report
