WITH classed AS (
    SELECT stage_id, len(entries) AS entries,
        CASE
            WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN len(entries) > 0 THEN 'with'
            ELSE 'without'
        END AS kind
    FROM ({{parsed_responses}})
)
SELECT stage::INT AS stage_id, count(kind) AS responses, count(*) FILTER (kind = 'failed') AS failed,
    count(*) FILTER (kind = 'unreadable') AS unreadable, count(*) FILTER (kind = 'with') AS with_leads,
    count(*) FILTER (kind = 'without') AS without_leads, coalesce(sum(entries), 0)::BIGINT AS lead_entries,
    (SELECT count(DISTINCT lead_id) FROM ({{sightings}}) s WHERE s.stage_id = stage) AS distinct_leads
FROM range(1, 25) stages (stage) LEFT JOIN classed c ON c.stage_id = stage
GROUP BY stage
