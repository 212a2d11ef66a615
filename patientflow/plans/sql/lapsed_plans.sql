SELECT p.patient_id, plan_id, mobile_number, package_name, due_date, (DATE '2025-06-15' - due_date)::INT AS days_lapsed
FROM ({{recent_statuses}}) p
JOIN ({{screened_patients}}) r USING (patient_id)
ANTI JOIN patient_csr_terms c ON c.rppobjectid = p.plan_id
ANTI JOIN patient_rpp_registration o ON o.patient_id = p.patient_id AND o.enrollment_date > p.due_date
WHERE next_plan_id IS NULL AND lapses_ok AND due_date BETWEEN '2024-06-01' AND '2025-06-14'
