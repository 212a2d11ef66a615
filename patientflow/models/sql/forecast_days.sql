-- The rows of visit_volume_forecast without their forecast.
WITH visits AS (FROM ({{dated_visits}}) WHERE hosp_name IS NOT NULL),
days AS (SELECT DISTINCT hosp_name, unnest(range(28))::INT AS ahead FROM visits WHERE day < '2025-05-19')
SELECT hosp_name, DATE '2025-05-19' + ahead AS visit_day,
    count(*) FILTER (day = DATE '2025-05-19' + ahead) AS actual,
    count(*) FILTER (day = DATE '2025-05-12' + ahead % 7) AS baseline
FROM days JOIN visits USING (hosp_name)
GROUP BY ALL
