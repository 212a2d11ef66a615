WITH leads AS (
    SELECT lead_id, row_no, coalesce(lead_stage, '') AS lead_stage, times[2] AS nextcallback_at, times[3] AS updated
    FROM ({{sheet_leads}}) JOIN ({{sheet_times}}) USING (row_no)
)
SELECT * EXCLUDE (updated), (DATE '2025-06-15' - nextcallback_at::DATE)::INT AS days_overdue,
    row_number() OVER (PARTITION BY lead_stage ORDER BY nextcallback_at, row_no) AS queue_no
FROM leads
WHERE nextcallback_at < '2025-06-15' AND (updated IS NULL OR updated < nextcallback_at)
    AND lead_stage NOT IN ('Won', 'Lost')
