WITH calls AS (
    SELECT patient_id, feedback_date, count(*) AS feedback_rows FROM patient_feedback
    WHERE patient_id IS NOT NULL AND feedback_date IS NOT NULL
    GROUP BY ALL
),
sessions AS (
    SELECT patient_id, session_date, max(is_absent) AS session_absent FROM patient_session
    WHERE session_date IS NOT NULL
    GROUP BY ALL
)
SELECT c.*, session_date, (feedback_date::DATE - session_date::DATE)::INT AS days_since, session_absent
FROM calls c ASOF LEFT JOIN sessions s ON s.patient_id = c.patient_id AND feedback_date >= session_date
