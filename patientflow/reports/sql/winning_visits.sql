-- The visit that stands for each phone and day, and the number that competed.
SELECT v.*, r.* EXCLUDE (patient_id, date_created), count(*) OVER (PARTITION BY mobile_number, day) AS contenders
FROM ({{dated_visits}}) v
JOIN ({{screened_patients}}) r USING (patient_id)
ANTI JOIN patient_csr_terms ON appointmentobjectid = _id
WHERE visits_ok AND day BETWEEN '2024-06-01' AND '2025-06-15'
QUALIFY row_number() OVER (PARTITION BY mobile_number, day ORDER BY appointment_date DESC, patient_id, _id) = 1
