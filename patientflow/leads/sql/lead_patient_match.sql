WITH candidates AS (
    SELECT lead_id, phone_key, patient_id,
        coalesce(lower(trim(patient_name, ' ')) = nullif(lower(trim(lead_name, ' ')), ''), false) AS same_name
    FROM ({{sheet_leads}}) LEFT JOIN ({{patient_phones}}) USING (phone_key)
)
SELECT lead_id, phone_key, count(patient_id) AS candidates,
    first(patient_id ORDER BY same_name DESC, patient_id) AS patient_id,
    CASE
        WHEN bool_or(same_name) THEN 'phone_and_name'
        WHEN count(patient_id) > 0 THEN 'phone'
        ELSE 'none'
    END AS match_type
FROM candidates
GROUP BY lead_id, phone_key
