WITH plans AS ({{usable_plans}}),
charged AS (
    SELECT session_date::DATE AS day, is_absent, (
        SELECT plan_id FROM plans p
        WHERE p.patient_id = s.patient_id AND s.session_date::DATE BETWEEN enrollment_date AND last_day
        ORDER BY enrollment_date DESC, plan_id DESC LIMIT 1
    ) AS plan_id
    FROM patient_session s
)
SELECT plan_id, patient_id, count(day) AS sessions,
    count(*) FILTER (NOT is_absent) AS attended, count(*) FILTER (is_absent) AS absent,
    min(day) FILTER (NOT is_absent) AS first_attended, max(day) FILTER (NOT is_absent) AS last_attended
FROM plans LEFT JOIN charged USING (plan_id)
GROUP BY ALL
