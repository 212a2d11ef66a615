WITH taken AS (
    SELECT 'Session' AS report, session_date::DATE AS day, patient_id, to_json(s)::VARCHAR AS content
    FROM patient_session s
    UNION ALL SELECT 'Feedback', feedback_date::DATE, patient_id, to_json(f)::VARCHAR FROM patient_feedback f
),
counts AS (
    SELECT report, date_trunc('month', day)::DATE AS month, coalesce(category_type, 'CSR') AS category_type,
        count(*) AS source_rows, count(DISTINCT content) AS distinct_rows,
        sum(greatest((SELECT count(*) FROM patient_csr_terms WHERE patientid = t.patient_id), 1))::BIGINT AS report_rows
    FROM taken t LEFT JOIN ({{screened_patients}}) USING (patient_id)
    WHERE day BETWEEN '2024-06-01' AND '2025-06-15'
    GROUP BY 1, 2, 3
)
SELECT *, report_rows / distinct_rows AS inflation FROM counts
