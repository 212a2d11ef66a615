SELECT _id AS appointment_id, patient_id, day AS opd_date,
    max(day) OVER (in_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS previous_day,
    dense_rank() OVER in_time AS day_number, if(is_repeat, 'OLD OPD', 'NEW OPD') AS opd_status
FROM ({{dated_bookings}})
WINDOW in_time AS (PARTITION BY patient_id ORDER BY day)
