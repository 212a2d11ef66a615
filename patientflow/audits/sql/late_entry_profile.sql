WITH events (table_name, day, entered) AS (
    SELECT 'patient_rpp_registration', enrollment_date, date_created::DATE FROM patient_rpp_registration
    UNION ALL SELECT 'patient_appointment', appointment_date::DATE, date_created::DATE FROM patient_appointment
    UNION ALL SELECT 'patient_session', session_date::DATE, date_created::DATE FROM patient_session
    UNION ALL SELECT 'patient_feedback', feedback_date::DATE, date_created::DATE FROM patient_feedback
)
SELECT table_name, date_trunc('month', day)::DATE AS month, count(*) AS row_count,
    count(*) FILTER (entered > last_day(day)) AS after_month_end,
    count(*) FILTER (entered > last_day(day) + 7) AS after_a_week,
    count(*) FILTER (entered > last_day(day) + 30) AS after_30_days,
    (max(entered - last_day(day)) FILTER (entered > last_day(day)))::INT AS most_days_late,
    after_month_end / row_count AS late_share
FROM events
WHERE day BETWEEN '2024-06-01' AND '2025-06-15' AND (entered > '2025-06-15') IS NOT TRUE
GROUP BY 1, 2
