-- Rows created after the as-of date.
SELECT landing_file, line_no, TaskListItemID, CompanyName, TaskListItemCreated, CAST(date_diff('day', CAST(TaskListItemCreated AS DATE), DATE '2026-07-01') AS INTEGER) AS days_open
FROM complaints WHERE CAST(TaskListItemCreated AS DATE) > DATE '2026-07-01'
