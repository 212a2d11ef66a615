WITH cells AS (
    FROM ({{sightings}})
    UNPIVOT INCLUDE NULLS (new_value FOR field IN (
        lead_name, lead_phone, lead_email, lead_source, lead_stage, treatment, lead_created_at, nextcallback_at,
        comments, last_updated
    ))
)
SELECT lead_id, fetched_at, request_id, entry_no, field, lag(new_value) OVER in_time AS old_value, new_value,
    lag(fetched_at) OVER in_time AS unchanged_at
FROM cells
WINDOW in_time AS (PARTITION BY lead_id, field ORDER BY fetched_at, request_id, entry_no)
QUALIFY unchanged_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
