WITH chosen AS (
    SELECT stage_id, request_id, json_keys(entries[1]) AS keys FROM ({{parsed_responses}})
    WHERE stage_id BETWEEN 1 AND 24 AND page_offset = 0 AND json_type(entries[1]) = 'OBJECT'
    ORDER BY stage_id, request_id LIMIT 1
)
SELECT stage_id, request_id, lead_key, (row_number() OVER (ORDER BY list_position(keys, lead_key)))::INT AS key_position
FROM (SELECT *, unnest(list_distinct(keys)) AS lead_key FROM chosen)
