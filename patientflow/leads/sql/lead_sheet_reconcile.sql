WITH sheet AS ({{sheet_leads}}),
crm AS ({{crm_rows}}),
compared AS (
    SELECT lead_id, row_no, c.lead_id IS NOT NULL AS in_crm, [
        name FOR name IN json_keys(to_json(c)) IF (to_json(c) ->> name) <> coalesce(to_json(s) ->> name, '')
    ] AS changed
    FROM sheet s FULL JOIN crm c USING (lead_id)
)
SELECT lead_id, row_no,
    CASE
        WHEN NOT in_crm THEN 'sheet_only'
        WHEN row_no IS NULL THEN 'crm_only'
        WHEN changed = [] THEN 'same'
        ELSE 'different'
    END AS state,
    if(state = 'different', array_to_string(changed, ','), '') AS changed_fields
FROM compared
