WITH earlier AS (
    WITH scope AS (SELECT * FROM ({{usable_plans}}) WHERE enrollment_date BETWEEN '2023-05-01' AND '2025-05-15')
    SELECT * FROM ({{statuses_in_scope}})
)
SELECT plan_id, coalesce(o.patient_id, n.patient_id) AS patient_id,
    CASE WHEN o.plan_status IS NULL THEN 'added' WHEN n.plan_status IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.plan_status AS old_status, n.plan_status AS new_status,
    o.months_with_us AS old_months, n.months_with_us AS new_months
FROM earlier o FULL JOIN ({{recent_statuses}}) n USING (plan_id)
WHERE o.plan_status IS DISTINCT FROM n.plan_status OR o.months_with_us <> n.months_with_us
