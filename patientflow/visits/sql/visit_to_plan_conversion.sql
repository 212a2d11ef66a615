WITH first_visits AS (SELECT patient_id, min(day) AS day FROM ({{dated_visits}}) GROUP BY ALL),
patients AS (
    SELECT lead_source,
        CASE
            WHEN EXISTS (FROM patient_prescription WHERE patient_id = v.patient_id AND suggest_rpp) THEN 'Yes'
            WHEN EXISTS (FROM patient_prescription WHERE patient_id = v.patient_id AND NOT suggest_rpp) THEN 'No'
            ELSE 'Unknown'
        END AS advice,
        (
            SELECT min(enrollment_date) FROM patient_rpp_registration
            WHERE patient_id = v.patient_id AND enrollment_date BETWEEN v.day AND v.day + 45
        ) - v.day AS wait
    FROM first_visits v JOIN patient_registration USING (patient_id)
    WHERE day <= '2025-05-01'
)
SELECT lead_source, advice, count(*) AS patients, count(wait) AS converted, count(wait) / count(*) AS conversion_rate,
    median(wait::DOUBLE) AS median_wait
FROM patients
GROUP BY lead_source, advice
