SELECT *, if(json_type(document, '$.lead_data') = 'ARRAY', json_extract(document, '$.lead_data[*]'), NULL) AS entries
FROM (SELECT *, if(http_status = 200 AND json_valid(body), body, NULL) AS document FROM lead_responses)
