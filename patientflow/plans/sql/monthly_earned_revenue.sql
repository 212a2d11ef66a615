WITH months AS (SELECT DISTINCT date_trunc('month', day)::DATE AS month FROM ({{report_days}})),
plans AS (SELECT *, amount / (last_day - enrollment_date + 1) AS daily FROM ({{usable_plans}}) WHERE isfinite(amount))
SELECT month, hosp_id,
    sum(if(date_trunc('month', enrollment_date) = month, amount, 0)) AS billed,
    sum(daily * (least(last_day, last_day(month)) - greatest(enrollment_date, month) + 1)) AS earned,
    sum(daily * greatest(last_day - last_day(month), 0)) AS deferred
FROM months JOIN plans ON enrollment_date <= last_day(month) AND last_day >= month
GROUP BY month, hosp_id
