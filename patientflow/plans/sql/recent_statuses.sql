WITH scope AS (SELECT * FROM ({{usable_plans}}) WHERE enrollment_date BETWEEN '2023-06-01' AND '2025-06-15')
SELECT * FROM ({{statuses_in_scope}})
