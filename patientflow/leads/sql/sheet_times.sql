-- The three time cells of every row. A time is written exactly if formatting it gives the cell back.
SELECT row_no, [
    CASE
        WHEN strftime(try_strptime(cell, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = cell
            THEN try_strptime(cell, '%Y-%m-%d %H:%M:%S')
        WHEN strftime(try_strptime(cell, '%d-%m-%Y'), '%d-%m-%Y') = cell THEN try_strptime(cell, '%d-%m-%Y')
    END
    FOR cell IN [lead_created_at, nextcallback_at, last_updated]
] AS times
FROM lead_sheet
