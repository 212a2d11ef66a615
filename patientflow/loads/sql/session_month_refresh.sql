WITH sessions AS (
    SELECT session_date::DATE AS day, coalesce(date_created::DATE, '-infinity') AS entered FROM patient_session
),
months AS (
    SELECT date_trunc('month', day)::DATE AS month,
        count(*) FILTER (entered <= '2025-05-15' AND day BETWEEN '2024-05-01' AND '2025-05-15') AS rows_before,
        count(*) FILTER (entered <= '2025-06-15' AND day BETWEEN '2024-06-01' AND '2025-06-15') AS rows_after
    FROM sessions GROUP BY ALL
)
SELECT *,
    CASE
        WHEN rows_before = 0 THEN 'added'
        WHEN rows_after = 0 THEN 'dropped'
        WHEN rows_before <> rows_after THEN 'rewritten'
        ELSE 'untouched'
    END AS action
FROM months
WHERE rows_before + rows_after > 0
