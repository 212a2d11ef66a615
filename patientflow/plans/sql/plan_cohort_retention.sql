WITH plans AS ({{usable_plans}}),
members AS (SELECT patient_id, date_trunc('month', min(enrollment_date))::DATE AS cohort_month FROM plans GROUP BY ALL),
followed AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, DATE '2025-06-01')))::INT AS month_offset
    FROM members
)
SELECT cohort_month, month_offset, count(DISTINCT f.patient_id) AS cohort_size,
    count(DISTINCT p.patient_id) AS retained,
    retained / cohort_size AS retention
FROM followed f
LEFT JOIN plans p ON p.patient_id = f.patient_id
    AND enrollment_date < cohort_month + to_months(month_offset + 1)
    AND last_day >= cohort_month + to_months(month_offset)
GROUP BY cohort_month, month_offset
