WITH counts AS (
    SELECT coalesce(l.lead_source, '') AS lead_source, count(DISTINCT lead_id) AS leads,
        count(DISTINCT lead_id) FILTER (patient_id IS NOT NULL) AS registered,
        count(DISTINCT lead_id) FILTER (patient_id IN (
            SELECT patient_id FROM patient_appointment
            WHERE appointment_status IN (1, 5) AND length(appointment_time_slot) > 0
        )) AS visited,
        count(DISTINCT lead_id) FILTER (patient_id IN (SELECT patient_id FROM patient_rpp_registration)) AS enrolled
    FROM ({{sheet_leads}}) l LEFT JOIN ({{patient_phones}}) USING (phone_key)
    GROUP BY 1
)
SELECT *, enrolled / leads AS enrolment_rate FROM counts
