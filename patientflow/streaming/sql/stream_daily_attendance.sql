SELECT session_date::DATE AS session_day, created_by_user_id, count(*) AS sessions,
    count(*) FILTER (NOT is_absent) AS attended, count(*) FILTER (is_absent) AS absent,
    count(*) FILTER (date_created - INTERVAL 24 HOUR > session_date) AS late_rows
FROM patient_session
WHERE session_date IS NOT NULL
GROUP BY ALL
