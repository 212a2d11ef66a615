WITH seen AS (
    SELECT *, right(regexp_replace(lead_phone, '[^0-9]', '', 'g'), 10) AS digits
    FROM ({{sightings}}) JOIN (SELECT request_id, entry_no, lead FROM ({{lead_objects}})) USING (request_id, entry_no)
),
opted_out AS (
    SELECT lead_id FROM seen WHERE json_type(lead, '$.do_not_call') = 'BOOLEAN'
    GROUP BY lead_id HAVING last(lead ->> 'do_not_call' ORDER BY fetched_at, request_id, entry_no) = 'true'
),
phones AS (SELECT patient_id, phone_key FROM ({{patient_phones}})),
listed (urgency, reason, record_id, phone_key) AS (
    SELECT 1, 'renewal', 'P:' || patient_id, phone_key FROM ({{renewal_worklist}}) JOIN phones USING (patient_id)
    UNION ALL SELECT 2, 'callback', 'L:' || lead_id, phone_key FROM ({{overdue_callbacks}}) JOIN ({{sheet_leads}}) USING (lead_id)
    UNION ALL SELECT 3, 'win_back', 'P:' || patient_id, phone_key FROM ({{lapsed_plans}}) JOIN phones USING (patient_id)
),
refused AS (
    SELECT *, CASE
        WHEN phone_key IS NULL THEN 'no_phone'
        WHEN phone_key IN (SELECT digits FROM seen SEMI JOIN opted_out USING (lead_id))
            OR record_id IN (SELECT 'L:' || lead_id FROM opted_out) THEN 'do_not_call'
    END AS refusal
    FROM listed
)
SELECT reason, record_id, phone_key, coalesce(refusal,
    if(row_number() OVER (PARTITION BY phone_key, refusal ORDER BY urgency, record_id) = 1, 'call', 'same_phone')) AS outcome
FROM refused
