WITH stored AS (
    WITH scope AS (SELECT * FROM ({{usable_plans}}) WHERE date_created IS NULL OR date_created < '2025-03-01')
    SELECT * FROM ({{statuses_in_scope}})
)
SELECT plan_id, n.patient_id, n.enrollment_date, n.plan_status, n.months_with_us, s.plan_status AS previous_status,
    CASE
        WHEN s.plan_status IS NULL THEN 'inserted'
        WHEN s.plan_status <> n.plan_status OR s.months_with_us <> n.months_with_us THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM ({{all_statuses}}) n LEFT JOIN stored s USING (plan_id)
