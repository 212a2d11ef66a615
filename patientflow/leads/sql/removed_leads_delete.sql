WITH seen AS (SELECT lead_id FROM ({{sightings}}) WHERE fetched_at >= '2025-06-01'),
judged AS (
    SELECT row_no, lead_id, lead_id IS NOT NULL AND EXISTS (FROM seen) AND lead_id NOT IN (FROM seen) AS removed
    FROM ({{trimmed_sheet}})
)
SELECT *, if(removed, NULL, 1 + row_number() OVER (PARTITION BY removed ORDER BY row_no)) AS new_row_no FROM judged
