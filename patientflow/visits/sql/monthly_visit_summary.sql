WITH months AS (
    SELECT date_trunc('month', day)::DATE AS month, hosp_name, count(*) AS visits,
        count(*) FILTER (NOT is_repeat) AS new_visits, count(*) FILTER (is_repeat) AS old_visits,
        count(DISTINCT patient_id) AS patients
    FROM ({{dated_visits}})
    WHERE day BETWEEN '2024-06-01' AND '2025-06-15'
    GROUP BY ALL
)
SELECT m.*, if(m.month = '2024-06-01', NULL, m.visits - coalesce(p.visits, 0)) AS visits_change
FROM months m LEFT JOIN months p ON p.hosp_name IS NOT DISTINCT FROM m.hosp_name
    AND p.month = m.month - INTERVAL 1 MONTH
