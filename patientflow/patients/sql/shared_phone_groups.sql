SELECT mobile_number, count(DISTINCT patient_id) AS patients, min(patient_id) AS first_patient_id,
    count(DISTINCT (patient_id, day)) FILTER (day IS NOT NULL) AS patient_days, count(DISTINCT day) AS phone_days,
    patient_days - phone_days AS hidden_days
FROM patient_registration LEFT JOIN ({{dated_visits}}) USING (patient_id)
GROUP BY mobile_number
HAVING patients > 1
