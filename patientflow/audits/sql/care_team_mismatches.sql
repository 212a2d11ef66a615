WITH quotes AS (
    SELECT patient_id, patient_rpp_id, true AS is_shown FROM patient_appointment
    UNION SELECT patient_id, patient_rpp_id, false FROM patient_rpp_registration
)
SELECT patient_id, role AS assigned_to_role_name,
    first(name ORDER BY assigned_at DESC NULLS FIRST, name NULLS LAST) FILTER (is_shown) AS shown_name,
    first(name ORDER BY assigned_at DESC NULLS FIRST, name NULLS LAST) FILTER (NOT is_shown) AS plan_name
FROM quotes JOIN ({{care_assignments}}) USING (patient_rpp_id)
WHERE patient_id IS NOT NULL
GROUP BY patient_id, role
HAVING shown_name IS DISTINCT FROM plan_name
