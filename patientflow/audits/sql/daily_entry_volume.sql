WITH days AS (SELECT unnest(range(DATE '2024-01-01', DATE '2025-06-15', INTERVAL 1 DAY))::DATE AS entry_day),
wide AS (
    SELECT entry_day,
        (SELECT count(*) FROM patient_registration WHERE date_created::DATE = entry_day) AS patient_registration,
        (SELECT count(*) FROM patient_rpp_registration WHERE date_created::DATE = entry_day)
            AS patient_rpp_registration,
        (SELECT count(*) FROM patient_appointment WHERE date_created::DATE = entry_day) AS patient_appointment,
        (SELECT count(*) FROM patient_rpp_assignment WHERE date_created::DATE = entry_day) AS patient_rpp_assignment,
        (SELECT count(*) FROM patient_prescription WHERE date_created::DATE = entry_day) AS patient_prescription,
        (SELECT count(*) FROM patient_session WHERE date_created::DATE = entry_day) AS patient_session,
        (SELECT count(*) FROM patient_feedback WHERE date_created::DATE = entry_day) AS patient_feedback
    FROM days
),
counts AS (UNPIVOT wide ON COLUMNS(* EXCLUDE (entry_day)) INTO NAME table_name VALUE row_count)
SELECT c.table_name, c.entry_day, c.row_count, median(e.row_count)::BIGINT AS usual_rows,
    (c.row_count - usual_rows) / greatest(mad(e.row_count) * 1.4826::DOUBLE, sqrt(usual_rows), 1) AS score,
    abs(score) > 4 AS is_unusual
FROM counts c
JOIN counts e
    ON e.table_name = c.table_name AND isodow(e.entry_day) = isodow(c.entry_day)
    AND c.entry_day - e.entry_day BETWEEN 7 AND 63
WHERE c.entry_day >= '2024-06-01'
GROUP BY 1, 2, 3
