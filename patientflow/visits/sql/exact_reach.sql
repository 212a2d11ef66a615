-- The counts that approx_patient_reach estimates.
WITH visits AS (SELECT *, date_trunc('month', day)::DATE AS month FROM ({{dated_visits}}) WHERE day <= '2025-06-15')
SELECT hosp_name, month, count(*) AS visits, count(DISTINCT patient_id) AS patients_month,
    (
        SELECT count(DISTINCT patient_id) FROM visits
        WHERE hosp_name IS NOT DISTINCT FROM v.hosp_name AND date_diff('month', month, v.month) BETWEEN 0 AND 11
    ) AS patients_12m
FROM visits v
WHERE month >= '2024-06-01'
GROUP BY hosp_name, month
