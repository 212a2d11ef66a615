SELECT _id AS appointment_id, patient_id, appointment_date::DATE AS opd_date, staff AS assigned_to,
    coalesce(appointment_time_slot, '') <> '' AS booked,
    CASE
        WHEN patient_id IS NULL THEN 'no_patient'
        WHEN appointment_date IS NULL THEN 'no_date'
        WHEN a.assigned_to IS NOT NULL AND staff IS NULL THEN 'bad_assigned_to'
    END AS reject_reason
FROM (SELECT *, ({{staff_number}}) AS staff FROM patient_appointment) a
