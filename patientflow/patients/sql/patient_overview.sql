WITH visits AS (FROM ({{dated_visits}}) WHERE day <= '2025-06-15'),
plans AS (FROM patient_rpp_registration WHERE enrollment_date <= '2025-06-15'),
sessions AS (FROM patient_session WHERE session_date::DATE <= '2025-06-15'),
calls AS (FROM patient_feedback WHERE feedback_date::DATE <= '2025-06-15'),
activity AS (
    SELECT patient_id, day FROM visits
    UNION SELECT patient_id, enrollment_date FROM plans
    UNION SELECT patient_id, session_date::DATE FROM sessions WHERE NOT is_absent
)
SELECT patient_id,
    (SELECT count(*) FROM visits WHERE patient_id = r.patient_id) AS visits,
    (SELECT count(*) FROM plans WHERE patient_id = r.patient_id) AS plans,
    (SELECT coalesce(sum(amount), 0) FROM plans WHERE patient_id = r.patient_id AND isfinite(amount)) AS plan_amount,
    (SELECT count(*) FROM sessions WHERE patient_id = r.patient_id AND NOT is_absent) AS sessions_attended,
    (SELECT count(*) FROM sessions WHERE patient_id = r.patient_id AND is_absent) AS sessions_missed,
    (SELECT count(*) FROM calls WHERE patient_id = r.patient_id) AS feedback_calls,
    EXISTS (FROM patient_prescription WHERE patient_id = r.patient_id AND suggest_rpp) AS plan_advised,
    (SELECT min(day) FROM activity WHERE patient_id = r.patient_id) AS first_activity,
    (SELECT max(day) FROM activity WHERE patient_id = r.patient_id) AS last_activity
FROM patient_registration r
