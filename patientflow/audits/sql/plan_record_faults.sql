WITH judged AS (
    SELECT _id AS plan_id, p.patient_id, p.hosp_id, p.enrollment_date, p.due_date,
        p.patient_id IS NULL AS no_patient,
        p.enrollment_date IS NULL AS no_enrollment_date,
        p.due_date IS NULL AS no_due_date,
        p.due_date < p.enrollment_date AS ends_before_start,
        p.due_date - p.enrollment_date > 1096 AS too_long,
        isfinite(p.amount) IS NOT TRUE AS no_amount,
        isfinite(p.amount) AND p.amount < 0 AS negative_amount,
        p.enrollment_date = prev_enrollment AS same_day_as_previous,
        p.due_date < prev_due AS ends_before_previous
    FROM patient_rpp_registration p LEFT JOIN ({{all_statuses}}) s ON s.plan_id = _id
)
SELECT * EXCLUDE (applies)
FROM (
    UNPIVOT judged ON COLUMNS(* EXCLUDE (plan_id, patient_id, hosp_id, enrollment_date, due_date))
    INTO NAME fault VALUE applies
)
WHERE applies
