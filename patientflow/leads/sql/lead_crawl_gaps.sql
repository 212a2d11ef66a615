WITH responses AS ({{parsed_responses}}),
wanted AS (
    SELECT crawl_id, unnest(range(1, 25))::INT AS stage_id, 0::BIGINT AS page_offset FROM responses
    UNION SELECT crawl_id, stage_id, page_offset::BIGINT + page_limit FROM responses WHERE len(entries) >= page_limit
)
SELECT crawl_id, stage_id, w.page_offset, count(request_id) AS attempts,
    last(http_status ORDER BY request_id) AS last_status
FROM wanted w LEFT JOIN responses USING (crawl_id, stage_id, page_offset)
WHERE stage_id BETWEEN 1 AND 24
GROUP BY ALL
HAVING count(entries) = 0
