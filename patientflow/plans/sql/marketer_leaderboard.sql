WITH totals AS (
    SELECT date_trunc('month', enrollment_date)::DATE AS month, marketing_person_name, count(*) AS new_patients,
        coalesce(sum(p.amount) FILTER (isfinite(p.amount)), 0) AS amount
    FROM ({{all_statuses}}) p JOIN ({{screened_patients}}) USING (patient_id)
    WHERE plan_status = 'NEW PLAN' AND lapses_ok AND marketing_person_name <> ''
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY month ORDER BY new_patients DESC) AS place FROM totals QUALIFY place <= 5
