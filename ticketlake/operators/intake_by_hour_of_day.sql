-- Intake per hour of creation and contact channel.
SELECT CAST(hour(TaskListItemCreated) AS INTEGER) AS hour, Channel, count(*) AS complaints, count(DISTINCT CompanyName) AS distinct_customers
FROM complaints GROUP BY 1, 2
