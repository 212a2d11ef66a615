-- All gaps of each package in ascending order, whose quantiles approx_renewal_gap_quantiles estimates.
SELECT package_name, list(gap ORDER BY gap) AS gaps
FROM (SELECT package_name, next_enrollment - due_date AS gap FROM ({{all_statuses}}))
WHERE gap IS NOT NULL
GROUP BY ALL
