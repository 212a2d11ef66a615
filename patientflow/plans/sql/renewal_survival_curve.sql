WITH studied AS (
    SELECT package_name, coalesce(next_enrollment <= '2025-06-15', false) AS is_renewed,
        if(is_renewed, greatest(next_enrollment - due_date, 0), DATE '2025-06-15' - due_date)::INT AS wait
    FROM ({{all_statuses}})
    WHERE enrollment_date <= '2025-06-15' AND due_date < '2025-06-15'
),
steps AS (
    SELECT package_name, wait AS wait_days,
        (SELECT count(*) FROM studied o WHERE o.package_name IS NOT DISTINCT FROM s.package_name AND o.wait >= s.wait)
            AS at_risk,
        count(*) AS renewed
    FROM studied s WHERE is_renewed GROUP BY package_name, wait
)
SELECT *, product(1 - renewed / at_risk) OVER (PARTITION BY package_name ORDER BY wait_days) AS unrenewed_share
FROM steps
