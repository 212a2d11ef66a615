WITH texts (table_name, column_name, value) AS (
    SELECT 'patient_registration', 'mobile_number', mobile_number FROM patient_registration
    UNION ALL SELECT 'patient_appointment', 'assigned_to', assigned_to FROM patient_appointment
    UNION ALL SELECT 'patient_feedback', 'updated_by_user_id', updated_by_user_id FROM patient_feedback
),
amounts (table_name, column_name, value) AS (
    SELECT 'patient_registration', 'amount', amount FROM patient_registration
    UNION ALL SELECT 'patient_rpp_registration', 'amount', amount FROM patient_rpp_registration
),
outcomes AS (
    SELECT table_name, column_name,
        CASE
            WHEN regexp_full_match(coalesce(value, ''), ' *') THEN 'missing'
            WHEN NOT regexp_full_match(value, ' *[+-]?[0-9]+ *') THEN 'not_a_number'
            WHEN try_cast(value AS BIGINT) IS NULL THEN 'too_large'
            WHEN regexp_full_match(value, '0|-?[1-9][0-9]*') THEN 'exact'
            ELSE 'altered'
        END AS outcome
    FROM texts
    UNION ALL
    SELECT table_name, column_name,
        CASE
            WHEN value IS NULL THEN 'missing'
            WHEN isnan(value) THEN 'not_a_number'
            WHEN try_cast(value AS BIGINT) IS NULL THEN 'too_large'
            WHEN value = floor(value) THEN 'exact'
            ELSE 'altered'
        END
    FROM amounts
)
SELECT *, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share
FROM outcomes
GROUP BY table_name, column_name, outcome
