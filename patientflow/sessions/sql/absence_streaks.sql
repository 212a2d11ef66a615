WITH days AS (
    SELECT patient_id, session_date::DATE AS day, bool_and(is_absent) AS missed FROM patient_session
    WHERE patient_id IS NOT NULL AND is_absent IS NOT NULL AND session_date::DATE <= '2025-06-15'
    GROUP BY ALL
),
missed AS (
    SELECT *, (SELECT min(day) FROM days WHERE patient_id = d.patient_id AND day > d.day AND NOT missed) AS returned_on
    FROM days d WHERE missed
)
SELECT patient_id, min(day) AS first_missed, max(day) AS last_missed, count(*) AS missed_days, returned_on
FROM missed
GROUP BY ALL
HAVING missed_days >= 3
