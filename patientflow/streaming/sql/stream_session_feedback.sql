SELECT s.patient_id, session_date, min(feedback_date) AS first_feedback, count(feedback_date) > 0 AS followed_up
FROM patient_session s
LEFT JOIN patient_feedback f
    ON f.patient_id = s.patient_id AND feedback_date BETWEEN session_date AND session_date + INTERVAL 72 HOUR
WHERE NOT s.is_absent AND s.patient_id IS NOT NULL AND session_date IS NOT NULL
GROUP BY ALL
