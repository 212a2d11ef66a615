WITH diagnosed AS (
    SELECT DISTINCT patient_id, diagnosis_name,
        (SELECT count(DISTINCT enrollment_date) FROM patient_rpp_registration WHERE patient_id = d.patient_id) AS days,
        (SELECT count(is_absent) FROM patient_session WHERE patient_id = d.patient_id) AS marked,
        (SELECT count(*) FROM patient_session WHERE patient_id = d.patient_id AND is_absent) AS missed
    FROM patient_provision_diagnosis_treatment d
    WHERE patient_id IS NOT NULL AND diagnosis_name <> ''
)
SELECT diagnosis_name, count(*) AS patients, count(*) FILTER (days > 0) AS with_plan,
    count(*) FILTER (days > 1) AS with_repeat_plan, sum(marked)::BIGINT AS sessions_marked,
    sum(missed) / nullif(sum(marked), 0) AS absence_rate
FROM diagnosed
GROUP BY ALL
