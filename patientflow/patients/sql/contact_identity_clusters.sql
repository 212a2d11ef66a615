WITH RECURSIVE records AS (
    SELECT 'L:' || lead_id AS record_id, phone_key, lower(trim(lead_email, ' ')) AS email FROM ({{sheet_leads}})
    UNION ALL SELECT 'P:' || patient_id, phone_key, NULL FROM ({{patient_phones}})
),
contacts AS (
    SELECT record_id, phone_key AS contact FROM records
    UNION ALL SELECT record_id, email FROM records WHERE email LIKE '%@%' AND email NOT LIKE '%.invalid'
),
links AS (SELECT a.record_id AS one, b.record_id AS other FROM contacts a JOIN contacts b USING (contact)),
reached AS (
    SELECT record_id, record_id AS member FROM records
    UNION SELECT record_id, other FROM reached JOIN links ON one = member
)
SELECT record_id, min(member) AS cluster_id, count(*) AS cluster_size,
    count(*) FILTER (member LIKE 'P:%') AS cluster_patients
FROM reached
GROUP BY ALL
