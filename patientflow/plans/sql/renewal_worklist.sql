SELECT p.patient_id, plan_id, hosp_id, due_date, (due_date - DATE '2025-06-15')::INT AS days_to_due,
    if(due_date < '2025-06-15', 'GRACE', 'DUE') AS phase,
    (
        SELECT max(session_date::DATE) FROM patient_session s
        WHERE s.patient_id = p.patient_id AND NOT is_absent AND session_date::DATE <= '2025-06-15'
    ) AS last_attended,
    row_number() OVER (PARTITION BY hosp_id ORDER BY due_date, p.patient_id) AS call_rank
FROM ({{all_statuses}}) p
JOIN ({{screened_patients}}) r USING (patient_id)
ANTI JOIN patient_csr_terms c ON c.rppobjectid = p.plan_id
WHERE next_plan_id IS NULL AND lapses_ok AND abs(due_date - DATE '2025-06-15') <= 45
