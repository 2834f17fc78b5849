-- Per customer: rows in each age bucket side by side.
WITH c AS (SELECT CompanyName, CAST(date_diff('day', CAST(TaskListItemCreated AS DATE), DATE '2026-07-01') AS INTEGER) AS d FROM complaints)
SELECT CompanyName AS customer,
       count(*) FILTER (WHERE d <= 7) AS new_count,
       count(*) FILTER (WHERE d > 7 AND d <= 30) AS active_count,
       count(*) FILTER (WHERE d > 30 AND d <= 60) AS aging_count,
       count(*) FILTER (WHERE d > 60 OR d IS NULL) AS critical_count,
       count(*) AS total,
       count(*) FILTER (WHERE d > 60) AS flagged_critical
FROM c GROUP BY 1
