WITH calls AS (SELECT hosp_name, feedback_date::DATE AS called_on, is_absent FROM patient_feedback),
calendar AS (
    SELECT hosp_name, unnest(generate_series(DATE '2024-06-01', DATE '2025-06-15', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT hosp_name FROM calls WHERE called_on BETWEEN '2024-06-01' AND '2025-06-15')
)
SELECT d.hosp_name, day AS feedback_day, count(*) FILTER (called_on = day) AS calls, count(called_on) AS calls_28d,
    count(*) FILTER (is_absent) AS absent_28d, avg(is_absent::INT) AS absent_rate_28d
FROM calendar d LEFT JOIN calls c ON c.hosp_name IS NOT DISTINCT FROM d.hosp_name AND called_on BETWEEN day - 27 AND day
GROUP BY d.hosp_name, day
