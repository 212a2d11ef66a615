SELECT staff AS assigned_to, day AS opd_date, appointment_time_slot, count(*) AS visits,
    count(DISTINCT patient_id) AS patients, min(_id) AS first_appointment_id, max(_id) AS last_appointment_id
FROM (SELECT *, ({{staff_number}}) AS staff FROM ({{dated_visits}}))
WHERE staff IS NOT NULL
GROUP BY ALL
HAVING patients > 1
