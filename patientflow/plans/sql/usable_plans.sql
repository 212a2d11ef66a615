SELECT _id AS plan_id, * EXCLUDE (_id),
    CASE WHEN due_date > enrollment_date THEN due_date ELSE enrollment_date END AS last_day
FROM patient_rpp_registration
WHERE patient_id IS NOT NULL AND enrollment_date IS NOT NULL
