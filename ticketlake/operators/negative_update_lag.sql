-- Rows updated before they were created.
SELECT landing_file, line_no, TaskListItemID, TaskListItemCreated, LastUpdateDateTime,
       CAST((epoch_us(LastUpdateDateTime) - epoch_us(TaskListItemCreated)) // 1000000 AS BIGINT) AS lag_seconds
FROM complaints WHERE LastUpdateDateTime < TaskListItemCreated
