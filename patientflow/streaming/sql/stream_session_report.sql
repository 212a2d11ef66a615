SELECT DISTINCT s.*, lead_source, coalesce(category_type, 'CSR') AS category_type
FROM patient_session s LEFT JOIN ({{screened_patients}}) USING (patient_id)
WHERE session_date::DATE BETWEEN '2024-06-01' AND '2025-06-15'
