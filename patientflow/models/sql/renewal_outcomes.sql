-- The rows of renewal_prediction without their score.
WITH plans AS ({{usable_plans}})
SELECT plan_id, patient_id,
    EXISTS (
        FROM plans WHERE patient_id = p.patient_id AND enrollment_date BETWEEN p.enrollment_date + 1 AND p.due_date + 45
    ) AS renewed
FROM plans p
WHERE due_date >= enrollment_date AND due_date BETWEEN '2025-01-01' AND '2025-04-30'
