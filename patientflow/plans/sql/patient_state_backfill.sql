WITH month_ends AS (
    SELECT last_day(unnest(generate_series(DATE '2024-06-01', DATE '2025-05-01', INTERVAL 1 MONTH))) AS month_end
)
SELECT month_end, patient_id, plan_id,
    CASE
        WHEN due_date IS NULL OR due_date >= month_end THEN 'ACTIVE'
        WHEN month_end - due_date <= 45 THEN 'GRACE'
        ELSE 'INACTIVE'
    END AS state,
    count(*) OVER (PARTITION BY month_end, patient_id) AS plans_so_far
FROM month_ends JOIN ({{usable_plans}}) ON enrollment_date <= month_end
QUALIFY row_number() OVER (PARTITION BY month_end, patient_id ORDER BY enrollment_date DESC, plan_id DESC) = 1
