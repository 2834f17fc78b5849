-- Intake by day of week (1 = Sunday), per-day average and mean update lag.
SELECT CAST(dayofweek(TaskListItemCreated) + 1 AS INTEGER) AS created_day_of_week, count(*) AS complaints,
       count(DISTINCT CAST(TaskListItemCreated AS DATE)) AS distinct_dates,
       CASE WHEN count(DISTINCT CAST(TaskListItemCreated AS DATE)) > 0 THEN count(*) / count(DISTINCT CAST(TaskListItemCreated AS DATE)) END AS avg_per_day,
       avg(date_diff('day', CAST(TaskListItemCreated AS DATE), CAST(LastUpdateDateTime AS DATE))) AS avg_days_to_last_update
FROM complaints GROUP BY 1
