-- The rows of lead_conversion_scoring without their score.
SELECT lead_id, (phone_key IN (SELECT phone_key FROM ({{patient_phones}}))) IS TRUE AS converted
FROM ({{sheet_leads}}) JOIN ({{sheet_times}}) USING (row_no)
WHERE phone_key IS NOT NULL AND times[1] >= '2025-01-01'
