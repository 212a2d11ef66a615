WITH plans AS ({{usable_plans}}),
marked AS (
    SELECT *, NOT EXISTS (
        FROM plans o
        WHERE o.patient_id = p.patient_id AND (o.enrollment_date, o.plan_id) < (p.enrollment_date, p.plan_id)
            AND p.enrollment_date - o.last_day <= 45
    ) AS opens
    FROM plans p
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY patient_id ORDER BY enrollment_date, plan_id) AS spell_no
    FROM marked
),
days AS (SELECT *, unnest(generate_series(enrollment_date, last_day, INTERVAL 1 DAY))::DATE AS day FROM numbered)
SELECT patient_id, spell_no, min(day) AS spell_start, max(day) AS spell_end,
    count(DISTINCT plan_id) AS plans, count(DISTINCT day) AS covered_days
FROM days
GROUP BY ALL
