-- The rows of session_absence_prediction without their score.
SELECT patient_id, session_date, bool_or(is_absent) AS absent
FROM patient_session
WHERE patient_id IS NOT NULL AND session_date::DATE BETWEEN '2025-03-01' AND '2025-06-15'
GROUP BY ALL
HAVING absent IS NOT NULL
