SELECT tab, true AS servable, '' AS lacking_tables, row_count FROM ({{report_refresh_run}})
