SELECT day AS census_date, hosp_id, count(*) AS plans, count(DISTINCT patient_id) AS patients,
    count(*) FILTER (enrollment_date = day) AS starts, count(*) FILTER (last_day = day) AS ends
FROM ({{report_days}}) JOIN ({{usable_plans}}) ON day BETWEEN enrollment_date AND last_day
GROUP BY day, hosp_id
