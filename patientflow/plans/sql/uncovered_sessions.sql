WITH plans AS ({{usable_plans}}),
uncovered AS (
    SELECT patient_id, day,
        (SELECT max(last_day) FROM plans WHERE patient_id = s.patient_id AND last_day < day) AS covered_until
    FROM (SELECT patient_id, session_date::DATE AS day FROM patient_session WHERE NOT is_absent) s
    WHERE patient_id IS NOT NULL AND day BETWEEN '2024-06-01' AND '2025-06-15'
        AND NOT EXISTS (FROM plans WHERE patient_id = s.patient_id AND day BETWEEN enrollment_date AND last_day)
)
SELECT patient_id, covered_until, min(day) AS first_day, max(day) AS last_day, count(*) AS sessions
FROM uncovered
GROUP BY ALL
