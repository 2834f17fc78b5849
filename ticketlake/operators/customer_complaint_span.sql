-- Per customer: first and last creation, counts and mean gap in hours.
SELECT CompanyName AS customer, count(*) AS complaints, count(DISTINCT TaskListItemID) AS distinct_ids,
       min(TaskListItemCreated) AS first_created, max(TaskListItemCreated) AS last_created,
       CAST(date_diff('day', CAST(min(TaskListItemCreated) AS DATE), CAST(max(TaskListItemCreated) AS DATE)) AS INTEGER) AS active_days,
       CASE WHEN count(*) > 1 THEN (epoch_us(max(TaskListItemCreated)) - epoch_us(min(TaskListItemCreated))) / 3.6e9 / (count(*) - 1) END AS mean_gap_hours
FROM complaints WHERE TaskListItemCreated IS NOT NULL GROUP BY 1
