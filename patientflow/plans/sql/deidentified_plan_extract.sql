WITH plans AS (
    SELECT patient_id, enrollment_date, hosp_id, gender_name, package_name, plan_status, diagnosis_name
    FROM (SELECT plan_id AS _id, plan_status FROM ({{plan_lifecycle_history}}))
    JOIN patient_rpp_registration USING (_id)
    JOIN patient_registration USING (patient_id)
    LEFT JOIN ({{diagnosis_by_patient}}) USING (patient_id)
),
months AS (
    SELECT *, 1 AS level, date_trunc('month', enrollment_date)::DATE AS period_start,
        count(DISTINCT patient_id) OVER (PARTITION BY period_start, hosp_id, gender_name) AS n
    FROM plans
),
quarters AS (
    SELECT * REPLACE (2 AS level, date_trunc('quarter', enrollment_date)::DATE AS period_start,
        count(DISTINCT patient_id) OVER (PARTITION BY date_trunc('quarter', enrollment_date), hosp_id, gender_name) AS n)
    FROM months WHERE months.n < 5
),
years AS (
    SELECT * REPLACE (3 AS level, date_trunc('year', enrollment_date)::DATE AS period_start,
        count(DISTINCT patient_id) OVER (PARTITION BY year(enrollment_date), hosp_id, gender_name) AS n)
    FROM quarters WHERE quarters.n < 5
),
bare AS (
    SELECT * REPLACE (4 AS level, NULL AS hosp_id, NULL AS gender_name,
        count(DISTINCT patient_id) OVER (PARTITION BY year(enrollment_date)) AS n)
    FROM years WHERE years.n < 5
)
SELECT level, period_start, hosp_id, gender_name, n AS group_patients, package_name, plan_status, diagnosis_name
FROM (FROM months UNION ALL FROM quarters UNION ALL FROM years UNION ALL FROM bare)
WHERE n >= 5
