SELECT *
FROM (
    SELECT request_id, generate_subscripts(entries, 1)::INT AS entry_no, stage_id, fetched_at, unnest(entries) AS lead
    FROM ({{parsed_responses}})
)
WHERE json_type(lead) = 'OBJECT'
