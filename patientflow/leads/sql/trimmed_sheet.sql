SELECT * REPLACE (nullif(regexp_replace(lead_id, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '') AS lead_id)
FROM lead_sheet
