WITH outcomes AS (
    SELECT hosp_name, patient_id,
        CASE
            WHEN (appointment_date::DATE BETWEEN '2024-06-01' AND '2025-06-15') IS NOT TRUE THEN 'out_of_period'
            WHEN coalesce(appointment_time_slot, '') = '' THEN 'not_booked'
            WHEN coalesce(appointment_status, 0) NOT IN (1, 5) THEN 'status'
            WHEN name_ok IS NULL THEN 'unregistered'
            WHEN _id IN (SELECT appointmentobjectid FROM patient_csr_terms) THEN 'csr_listed'
            WHEN is_nvf_facility IS NOT FALSE THEN 'nvf'
            WHEN NOT name_ok THEN 'test_name'
            WHEN _id IN (SELECT _id FROM ({{winning_visits}})) THEN 'reported'
            ELSE 'same_phone_day'
        END AS outcome
    FROM patient_appointment LEFT JOIN ({{screened_patients}}) USING (patient_id)
)
SELECT hosp_name, outcome, count(*) AS appointments, count(DISTINCT patient_id) AS patients FROM outcomes GROUP BY ALL
