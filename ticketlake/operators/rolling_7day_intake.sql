-- Daily intake with trailing seven-day totals over every calendar day.
WITH r AS (SELECT CAST(TaskListItemCreated AS DATE) AS dt, CompanyName FROM complaints WHERE TaskListItemCreated IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS created_date FROM r)
SELECT created_date,
       (SELECT count(*) FROM r WHERE r.dt = cal.created_date) AS opened,
       (SELECT count(*) FROM r WHERE r.dt BETWEEN cal.created_date - 6 AND cal.created_date) AS opened_7d,
       (SELECT count(*) FROM r WHERE r.dt BETWEEN cal.created_date - 6 AND cal.created_date) / 7.0 AS avg_7d,
       (SELECT count(DISTINCT CompanyName) FROM r WHERE r.dt BETWEEN cal.created_date - 6 AND cal.created_date) AS distinct_customers_7d
FROM cal
