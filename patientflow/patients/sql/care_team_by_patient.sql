WITH holders AS (
    SELECT patient_id, role, first(name ORDER BY assigned_at DESC NULLS FIRST, name NULLS LAST) AS name
    FROM ({{care_assignments}}) JOIN patient_appointment USING (patient_rpp_id)
    WHERE patient_id IS NOT NULL
    GROUP BY ALL
),
teams AS (SELECT patient_id, map(list(role), list(name)) AS team FROM holders GROUP BY ALL)
SELECT patient_id, team['Psychologist'] AS psychologist_name, team['Psychiatrist'] AS psychiatrist_name,
    team['Counsellor'] AS counsellor_name
FROM teams
