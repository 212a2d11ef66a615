WITH RECURSIVE crawls AS (
    SELECT crawl_id, row_number() OVER (ORDER BY min(fetched_at), crawl_id) AS place,
        crawl_id NOT IN (SELECT crawl_id FROM ({{lead_crawl_gaps}}) WHERE stage_id <> 2) AS finished
    FROM lead_responses GROUP BY crawl_id
),
seen AS (SELECT DISTINCT lead_id, crawl_id FROM ({{sightings}}) JOIN lead_responses USING (request_id)),
links AS (SELECT DISTINCT a.crawl_id, b.crawl_id AS other FROM seen a JOIN seen b USING (lead_id)),
reach AS (FROM links UNION SELECT r.crawl_id, l.other FROM reach r JOIN links l ON l.crawl_id = r.other),
leads AS (
    SELECT lead_id, arg_max(crawl_id, place) AS last_crawl_id, max(place) AS last_place
    FROM seen JOIN crawls USING (crawl_id) GROUP BY lead_id
)
SELECT lead_id, min(other) AS batch_id, last_crawl_id, count(*) FILTER (place > last_place) AS later_crawls,
    arg_min(other, place) FILTER (place > last_place AND finished) AS proof_crawl_id,
    CASE WHEN later_crawls = 0 THEN 'listed' WHEN proof_crawl_id IS NULL THEN 'unknown' ELSE 'deleted' END AS verdict
FROM leads JOIN reach ON reach.crawl_id = last_crawl_id JOIN crawls ON crawls.crawl_id = other
GROUP BY lead_id, last_crawl_id
