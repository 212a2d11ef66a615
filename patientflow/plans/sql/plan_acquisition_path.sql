WITH first_plans AS (SELECT * FROM ({{recent_statuses}}) WHERE plan_status = 'NEW PLAN')
SELECT p.patient_id, plan_id, enrollment_date,
    if(count(a._id) > 0, 'After OPD', 'Direct Plan') AS direct_after_opd,
    min(appointment_date)::DATE AS first_booked_day,
    coalesce(min(appointment_date)::DATE <= enrollment_date, false) AS booked_before_plan
FROM first_plans p
LEFT JOIN patient_appointment a ON a.patient_id = p.patient_id AND length(appointment_time_slot) > 0
GROUP BY p.patient_id, plan_id, enrollment_date
