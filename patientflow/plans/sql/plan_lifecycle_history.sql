SELECT plan_id, patient_id, enrollment_date, due_date, prev_enrollment, prev_due, months_with_us, plan_status
FROM ({{recent_statuses}})
