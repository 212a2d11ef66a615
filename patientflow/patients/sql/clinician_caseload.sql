WITH holders AS (
    SELECT _id, patient_id, role, first(name ORDER BY assigned_at DESC NULLS FIRST, name NULLS LAST) AS name
    FROM patient_rpp_registration JOIN ({{care_assignments}}) USING (patient_rpp_id)
    WHERE patient_id IS NOT NULL AND DATE '2025-06-15' BETWEEN enrollment_date AND due_date
    GROUP BY ALL
)
SELECT role AS assigned_to_role_name, name AS assigned_to_name, count(*) AS plans,
    count(DISTINCT patient_id) AS patients,
    count(*) / sum(count(*)) OVER (PARTITION BY role) AS role_share
FROM holders
GROUP BY role, name
