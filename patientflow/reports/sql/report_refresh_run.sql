WITH tabs (tab, row_count, column_count) AS (
    SELECT 'OPD', count(*), 14 FROM ({{visit_report_sync}})
    UNION ALL SELECT 'RPP', count(*), 23 FROM ({{plan_report_sync}})
    UNION ALL SELECT 'Feedback', count(*), 7 FROM ({{feedback_report_sync}})
    UNION ALL SELECT 'Session', count(*), 5 FROM ({{session_report_sync}})
)
SELECT tab, DATE '2025-06-15' AS as_of, row_count, column_count, tab <> 'OPD' OR row_count > 0 AS published FROM tabs
