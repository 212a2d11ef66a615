SELECT mobile_number, day AS opd_date, _id AS appointment_id, patient_id, appointment_date, contenders AS appointments
FROM ({{winning_visits}})
