WITH attended AS (
    SELECT patient_id, session_date::DATE AS day FROM patient_session
    WHERE NOT is_absent AND patient_id IS NOT NULL AND session_date IS NOT NULL
),
openings AS (
    SELECT DISTINCT patient_id, day AS first_day FROM attended a
    WHERE NOT EXISTS (FROM attended WHERE patient_id = a.patient_id AND day BETWEEN a.day - 45 AND a.day - 1)
)
SELECT a.patient_id, first_day, max(day) AS last_day, count(*) AS sessions, count(DISTINCT day) AS session_days
FROM attended a ASOF JOIN openings o ON o.patient_id = a.patient_id AND day >= first_day
GROUP BY ALL
