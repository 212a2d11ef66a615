SELECT mobile_number, count(*) AS appointments, (sum(count(*)) OVER ())::BIGINT AS total_appointments
FROM patient_appointment JOIN patient_registration USING (patient_id)
WHERE mobile_number IS NOT NULL
GROUP BY mobile_number
QUALIFY appointments >= 0.0015 * total_appointments
