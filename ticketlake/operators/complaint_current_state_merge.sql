-- One row per ticket id: the newest version wins, then the later in landing order.
WITH v AS (SELECT c.*, f.landed_at FROM complaints c JOIN landing_files f ON c.landing_file = f.file_name WHERE TaskListItemID IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY TaskListItemID ORDER BY LastUpdateDateTime DESC NULLS LAST, landed_at DESC, landing_file DESC, line_no DESC) AS rn,
             count(*) OVER (PARTITION BY TaskListItemID) AS versions,
             min(landed_at) OVER (PARTITION BY TaskListItemID) AS first_landed_at,
             max(landed_at) OVER (PARTITION BY TaskListItemID) AS last_landed_at FROM v)
SELECT TaskListItemID, CompanyName, TaskListItemCreated, LastUpdateDateTime, AssignedUserName, Channel, ComplaintSummary,
       versions, first_landed_at, last_landed_at
FROM r WHERE rn = 1
