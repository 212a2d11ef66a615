WITH plans AS ({{all_statuses}})
SELECT p.package_name, p.plan_status AS from_status, coalesce(n.plan_status, 'NONE') AS to_status, count(*) AS plans,
    count(n.plan_id) FILTER (n.package_name IS DISTINCT FROM p.package_name) AS switched,
    count(*) / sum(count(*)) OVER (PARTITION BY p.package_name, p.plan_status) AS share
FROM plans p LEFT JOIN plans n ON n.plan_id = p.next_plan_id
GROUP BY p.package_name, p.plan_status, n.plan_status
