WITH scope AS ({{usable_plans}}) SELECT * FROM ({{statuses_in_scope}})
