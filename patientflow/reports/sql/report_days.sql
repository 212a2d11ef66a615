SELECT unnest(generate_series(DATE '2024-06-01', DATE '2025-06-15', INTERVAL 1 DAY))::DATE AS day
