WITH crm AS ({{crm_rows}}),
updated AS (SELECT row_no, crm.* FROM crm JOIN ({{sheet_leads}}) USING (lead_id))
SELECT *, 'kept' AS action FROM lead_sheet ANTI JOIN updated USING (row_no)
UNION ALL
SELECT *, 'updated' FROM updated
UNION ALL
SELECT (SELECT coalesce(max(row_no), 1) FROM lead_sheet) + row_number() OVER (ORDER BY lead_id), *, 'inserted'
FROM crm ANTI JOIN updated USING (lead_id)
