WITH plans AS (SELECT *, date_trunc('month', enrollment_date)::DATE AS month FROM ({{all_statuses}}))
SELECT
    CASE grouping(month, hosp_id, plan_status)
        WHEN 0 THEN 'detail' WHEN 1 THEN 'hospital' WHEN 3 THEN 'month' ELSE 'total'
    END AS level,
    month, hosp_id, plan_status, count(*) AS plans, count(DISTINCT patient_id) AS patients,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS amount
FROM plans
GROUP BY ROLLUP (month, hosp_id, plan_status)
