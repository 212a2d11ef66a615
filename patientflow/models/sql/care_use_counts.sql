-- The rows of patient_segments without their segment.
SELECT patient_id,
    (
        SELECT count(*) FROM patient_appointment
        WHERE patient_id = r.patient_id AND appointment_status IN (1, 5) AND appointment_time_slot <> ''
    ) AS visits,
    (SELECT count(*) FROM patient_rpp_registration WHERE patient_id = r.patient_id) AS plans,
    (SELECT count(*) FROM patient_session WHERE patient_id = r.patient_id AND NOT is_absent) AS attended,
    (SELECT count(*) FROM patient_session WHERE patient_id = r.patient_id AND is_absent) AS missed
FROM patient_registration r
