WITH bookings AS (
    SELECT *, appointment_date::DATE AS day,
        day > min(appointment_date::DATE) OVER (PARTITION BY known_on, patient_id) AS is_repeat
    FROM (SELECT *, unnest([DATE '2025-05-31', DATE '2025-06-15']) AS known_on FROM patient_appointment)
    WHERE length(appointment_time_slot) > 0 AND (date_created::DATE > known_on) IS NOT TRUE
),
reports AS (
    SELECT known_on, patient_id, day AS opd_date, hosp_name, ({{staff_number}}) AS staff, assigned_to_role_name,
        appointment_time_slot, if(is_repeat, 'OLD OPD', 'NEW OPD') AS opd_status
    FROM bookings
    JOIN ({{screened_patients}}) USING (patient_id)
    ANTI JOIN patient_csr_terms ON appointmentobjectid = _id
    WHERE visits_ok AND appointment_status IN (1, 5) AND day BETWEEN '2024-05-01' AND '2025-05-31'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY known_on, mobile_number, day ORDER BY appointment_date DESC, patient_id, _id
    )
)
SELECT patient_id, opd_date,
    CASE WHEN o.known_on IS NULL THEN 'added' WHEN n.known_on IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.opd_status AS old_status, n.opd_status AS new_status,
    if(change <> 'changed', '', concat_ws(
        ',',
        if(o.hosp_name IS DISTINCT FROM n.hosp_name, 'hosp_name', NULL),
        if(o.staff IS DISTINCT FROM n.staff, 'assigned_to', NULL),
        if(o.assigned_to_role_name IS DISTINCT FROM n.assigned_to_role_name, 'assigned_to_role_name', NULL),
        if(o.appointment_time_slot <> n.appointment_time_slot, 'appointment_time_slot', NULL),
        if(o.opd_status <> n.opd_status, 'opd_status', NULL)
    )) AS changed_columns
FROM (FROM reports WHERE known_on = '2025-05-31') o
FULL JOIN (FROM reports WHERE known_on = '2025-06-15') n USING (patient_id, opd_date)
WHERE change <> 'changed' OR changed_columns <> ''
