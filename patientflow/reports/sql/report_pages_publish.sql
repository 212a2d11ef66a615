WITH days (tab, width, day) AS (
    SELECT 'OPD', 14, opd_date::DATE FROM ({{visit_report_sync}})
    UNION ALL SELECT 'RPP', 23, enrollment_date FROM ({{plan_report_sync}})
    UNION ALL SELECT 'Feedback', 7, strptime(feedback_date, '%d-%m-%Y')::DATE FROM ({{feedback_report_sync}})
    UNION ALL SELECT 'Session', 5, strptime(session_date, '%d-%m-%Y')::DATE FROM ({{session_report_sync}})
),
paged AS (SELECT *, (row_number() OVER (PARTITION BY tab ORDER BY day) - 1) // (20000 // width - 1) + 1 AS page_no FROM days)
SELECT tab, page_no, count(*) AS row_count, min(day) AS first_day, max(day) AS last_day FROM paged GROUP BY ALL
