SELECT coalesce(COLUMNS(* EXCLUDE (request_id, entry_no, stage_id, fetched_at)), '')
FROM ({{sightings}})
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY fetched_at DESC, request_id DESC, entry_no DESC) = 1
