WITH seen AS (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY fetched_at, request_id) AS place,
        row_number() OVER (PARTITION BY lead_id, stage_id ORDER BY fetched_at, request_id) AS place_in_stage
    FROM (SELECT DISTINCT lead_id, stage_id, fetched_at, request_id FROM ({{sightings}}))
)
SELECT lead_id, row_number() OVER in_time AS stay_no, stage_id, min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen, count(*) AS sightings, lead(stage_id) OVER in_time AS next_stage_id,
    lead(min(fetched_at)) OVER in_time AS left_by
FROM seen
GROUP BY lead_id, stage_id, place - place_in_stage
WINDOW in_time AS (PARTITION BY lead_id ORDER BY min(place))
