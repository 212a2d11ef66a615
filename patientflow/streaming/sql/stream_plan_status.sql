SELECT patient_id, plan_id, enrollment_date, due_date, plan_status, count(*) OVER patient AS plans,
    count(*) FILTER (plan_status = 'REVIVAL') OVER patient AS revivals
FROM ({{all_statuses}})
WINDOW patient AS (PARTITION BY patient_id)
QUALIFY next_plan_id IS NULL
