WITH leads AS (
    SELECT lead_id, lead_source, lead_created_at, right(regexp_replace(lead_phone, '[^0-9]', '', 'g'), 10) AS digits,
        if(json_type(lead, '$.campaign.code') = 'VARCHAR', lead ->> '$.campaign.code', NULL) AS campaign_code
    FROM ({{lead_response_ingest}})
    JOIN (SELECT request_id, entry_no, lead FROM ({{lead_objects}})) USING (request_id, entry_no)
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY fetched_at DESC, request_id DESC, entry_no DESC) = 1
),
touches AS (
    SELECT _id, amount, lead_id IS NOT NULL AS attributed, lead_source, campaign_code,
        row_number() OVER (PARTITION BY _id ORDER BY lead_created_at, lead_id) AS place, count(*) OVER (PARTITION BY _id) AS n
    FROM patient_rpp_registration
    LEFT JOIN (SELECT patient_id, phone_key FROM ({{patient_phones}})) USING (patient_id)
    LEFT JOIN leads ON digits = phone_key AND lead_created_at::DATE <= enrollment_date
    WHERE enrollment_date IS NOT NULL AND isfinite(amount)
)
SELECT attributed, lead_source, campaign_code, count(DISTINCT _id) AS plans, sum(if(place = 1, amount, 0)) AS first_touch,
    sum(if(place = n, amount, 0)) AS last_touch, sum(amount / n) AS equal_share
FROM touches GROUP BY ALL
