SELECT lead_id, row_no, (SELECT count(*) FROM lead_sheet) AS total_records FROM ({{sheet_leads}})
