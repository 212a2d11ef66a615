SELECT * FROM ({{dated_bookings}}) WHERE appointment_status IN (1, 5)
