WITH leads AS ({{lead_objects}}),
members AS (SELECT fetched_at, lead, unnest(list_distinct(json_keys(lead))) AS lead_key FROM leads)
SELECT lead_key,
    CASE json_type(lead, '/' || replace(replace(lead_key, '~', '~0'), '/', '~1'))
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_type,
    count(*) AS objects, count(*) / (SELECT count(*) FROM leads) AS share,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM members
GROUP BY 1, 2
