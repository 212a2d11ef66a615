SELECT lead_id, stage_id, request_id, lead_name, lead_phone, lead_stage, min(fetched_at) OVER same_lead AS first_seen,
    fetched_at AS last_seen, count(*) OVER same_lead AS sightings
FROM ({{sightings}})
WINDOW same_lead AS (PARTITION BY lead_id)
QUALIFY row_number() OVER (same_lead ORDER BY fetched_at DESC, request_id DESC, entry_no DESC) = 1
