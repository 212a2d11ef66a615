SELECT created_by_user_id, date_trunc('month', session_date)::DATE AS month,
    coalesce(category_type, 'CSR') AS category_type,
    count(*) AS sessions, count(*) FILTER (NOT is_absent) AS attended, count(*) FILTER (is_absent) AS absent,
    count(*) - count(is_absent) AS unmarked, count(DISTINCT patient_id) AS patients, avg(is_absent::INT) AS absence_rate
FROM patient_session LEFT JOIN ({{screened_patients}}) USING (patient_id)
WHERE session_date::DATE BETWEEN '2024-06-01' AND '2025-06-15'
GROUP BY ALL
