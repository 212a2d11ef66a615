WITH plans AS (
    SELECT p.*, r.* EXCLUDE (patient_id, amount, date_created)
    FROM ({{recent_statuses}}) p
    JOIN ({{screened_patients}}) r USING (patient_id)
    ANTI JOIN patient_csr_terms ON rppobjectid = plan_id
),
lines AS (
    FROM plans WHERE enrolments_ok
    QUALIFY row_number() OVER (PARTITION BY mobile_number, enrollment_date ORDER BY patient_id, plan_id) = 1
    UNION ALL
    SELECT * REPLACE (due_date AS enrollment_date, NULL AS due_date, 'INACTIVE' AS plan_status, 2 AS months_with_us)
    FROM plans SEMI JOIN ({{lapsed_plans}}) USING (plan_id)
)
SELECT patient_id, hosp_id, assigned_to, gender_name, hosp_name,
    if(regexp_full_match(mobile_number, ' *[+-]?[0-9]+ *'), try_cast(mobile_number AS BIGINT), NULL) AS mobile_number,
    patient_name, lead_source, marketing_person_name, psychologist_name, psychiatrist_name, counsellor_name,
    counsellor_user_id, enrollment_date, due_date, package_name, plan_status,
    if(plan_status = 'NEW PLAN', path, NULL) AS direct_after_opd,
    patient_ref_id, months_with_us, diagnosis_name, assessment_name, try_cast(round_even(amount, 0) AS BIGINT) AS amount
FROM lines
LEFT JOIN ({{care_team_by_patient}}) USING (patient_id)
LEFT JOIN ({{diagnosis_by_patient}}) USING (patient_id)
LEFT JOIN (SELECT patient_id, direct_after_opd AS path FROM ({{plan_acquisition_path}})) USING (patient_id)
