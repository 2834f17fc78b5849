-- Ticket ids delivered more than once: copies, versions and files.
SELECT TaskListItemID, count(*) AS copies,
       count(DISTINCT (CompanyName, TaskListItemCreated, LastUpdateDateTime, AssignedUserName, Channel, ComplaintSummary)) AS distinct_versions,
       count(*) - count(DISTINCT (CompanyName, TaskListItemCreated, LastUpdateDateTime, AssignedUserName, Channel, ComplaintSummary)) AS exact_copies,
       count(DISTINCT landing_file) AS files
FROM complaints WHERE TaskListItemID IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
