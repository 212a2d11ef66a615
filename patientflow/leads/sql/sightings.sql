SELECT request_id, entry_no, stage_id, fetched_at,
    regexp_replace(lead ->> 'lead_id', '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS lead_id,
    lead ->> 'lead_name' AS lead_name, lead ->> 'lead_phone' AS lead_phone, lead ->> 'lead_email' AS lead_email,
    lead ->> 'lead_source' AS lead_source, lead ->> 'lead_stage' AS lead_stage, lead ->> 'treatment' AS treatment,
    lead ->> 'lead_created_at' AS lead_created_at, lead ->> 'nextcallback_at' AS nextcallback_at,
    lead ->> 'comments' AS comments, lead ->> 'last_updated' AS last_updated
FROM ({{lead_objects}})
WHERE json_type(lead, '$.lead_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') AND lead_id <> ''
