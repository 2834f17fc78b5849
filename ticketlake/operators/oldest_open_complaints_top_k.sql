-- The hundred longest-open rows, ranked.
SELECT CAST(row_number() OVER (ORDER BY CAST(date_diff('day', CAST(TaskListItemCreated AS DATE), DATE '2026-07-01') AS INTEGER) DESC, TaskListItemID ASC NULLS LAST, CompanyName ASC NULLS LAST, AssignedUserName ASC NULLS LAST, TaskListItemCreated) AS INTEGER) AS rank,
       TaskListItemID, CompanyName, TaskListItemCreated, AssignedUserName, CAST(date_diff('day', CAST(TaskListItemCreated AS DATE), DATE '2026-07-01') AS INTEGER) AS days_open
FROM complaints WHERE TaskListItemCreated IS NOT NULL
ORDER BY 1 LIMIT 100
