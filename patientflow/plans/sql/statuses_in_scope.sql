-- Every plan of the relation "scope" with its neighbours, count and status.
SELECT *,
    lag(enrollment_date) OVER by_date AS prev_enrollment,
    lag(due_date) OVER by_date AS prev_due,
    lead(plan_id) OVER by_date AS next_plan_id,
    lead(enrollment_date) OVER by_date AS next_enrollment,
    (SELECT count(*) FROM scope o WHERE o.patient_id = p.patient_id AND o.enrollment_date <= p.enrollment_date)
        AS months_with_us,
    CASE
        WHEN row_number() OVER by_date = 1 THEN 'NEW PLAN'
        WHEN enrollment_date - lag(due_date) OVER by_date <= 0 THEN 'RENEWAL'
        WHEN enrollment_date - lag(due_date) OVER by_date <= 45 THEN 'LATE RENEWAL'
        ELSE 'REVIVAL'
    END AS plan_status
FROM scope p
WINDOW by_date AS (PARTITION BY patient_id ORDER BY enrollment_date, plan_id)
