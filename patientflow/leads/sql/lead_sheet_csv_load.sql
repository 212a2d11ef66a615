WITH cells AS (SELECT row_no, coalesce(COLUMNS(* EXCLUDE (row_no)), '') FROM ({{trimmed_sheet}}))
SELECT c.* REPLACE (times[1] AS lead_created_at, times[2] AS nextcallback_at, times[3] AS last_updated),
    (len([cell FOR cell IN [c.lead_created_at, c.nextcallback_at, c.last_updated] IF cell <> ''])
        - list_count(times))::INT AS bad_times
FROM cells c JOIN ({{sheet_times}}) USING (row_no)
