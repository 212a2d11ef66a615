WITH moments AS (
    SELECT patient_rpp_id, role, assigned_at, min(name) AS name FROM ({{care_assignments}})
    WHERE patient_rpp_id IS NOT NULL AND name IS NOT NULL AND assigned_at IS NOT NULL
    GROUP BY ALL
),
handovers AS (
    FROM moments QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY patient_rpp_id, role ORDER BY assigned_at)
)
SELECT patient_rpp_id, role AS assigned_to_role_name, row_number() OVER in_time AS period_no, name AS assigned_to_name,
    assigned_at AS valid_from, lead(assigned_at) OVER in_time AS valid_to
FROM handovers
WINDOW in_time AS (PARTITION BY patient_rpp_id, role ORDER BY assigned_at)
