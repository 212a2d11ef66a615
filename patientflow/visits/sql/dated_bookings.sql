SELECT *, appointment_date::DATE AS day, day > min(appointment_date::DATE) OVER (PARTITION BY patient_id) AS is_repeat
FROM patient_appointment
WHERE length(appointment_time_slot) > 0 AND patient_id IS NOT NULL AND appointment_date IS NOT NULL
