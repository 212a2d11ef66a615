WITH plans AS (FROM ({{usable_plans}}) WHERE enrollment_date < '2025-06-01'),
observed AS (
    SELECT patient_id, lead_source, min(enrollment_date) AS first_day,
        unnest(range(date_diff('month', min(enrollment_date), DATE '2025-06-01')))::INT AS month_offset
    FROM plans JOIN ({{screened_patients}}) USING (patient_id)
    WHERE lapses_ok
    GROUP BY patient_id, lead_source
),
months AS (
    SELECT lead_source, month_offset, count(DISTINCT o.patient_id) AS patients,
        coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS amount
    FROM observed o
    LEFT JOIN plans p ON p.patient_id = o.patient_id AND date_diff('month', first_day, enrollment_date) = month_offset
    GROUP BY ALL
)
SELECT *, sum(amount / patients) OVER (PARTITION BY lead_source ORDER BY month_offset) AS value_per_patient FROM months
