-- Channel share within each owner department.
WITH c AS (
  SELECT *, CAST(date_diff('day', CAST(TaskListItemCreated AS DATE), DATE '2026-07-01') AS INTEGER) AS d,
         CASE WHEN AssignedUserName IS NULL THEN NULL WHEN strpos(AssignedUserName, '@') = 0 THEN '' ELSE substr(AssignedUserName, 1, strpos(AssignedUserName, '@') - 1) END AS k
  FROM complaints),
e AS (SELECT EMP_ID, EMP_SORT_NAME, upper(EMP_CLASS_7) AS dept, CASE WHEN EMP_EMAIL_ADR IS NULL THEN NULL WHEN strpos(EMP_EMAIL_ADR, '@') = 0 THEN '' ELSE substr(EMP_EMAIL_ADR, 1, strpos(EMP_EMAIL_ADR, '@') - 1) END AS username FROM employees),
o AS (
  SELECT c.TaskListItemID AS complaint_id, c.CompanyName AS customer,
         CASE WHEN d <= 7 THEN 'New (0-7 days)' WHEN d <= 30 THEN 'Active (8-30 days)'
              WHEN d <= 60 THEN 'Aging (31-60 days)' ELSE 'Critical (60+ days)' END AS age_category,
         d AS days_open, CASE WHEN d > 60 THEN 1 ELSE 0 END AS is_critical,
         coalesce(e.EMP_SORT_NAME, 'Unassigned') AS owner_name,
         coalesce(e.dept, 'UNASSIGNED') AS owner_department,
         c.Channel, c.TaskListItemCreated, c.LastUpdateDateTime
  FROM c LEFT JOIN e ON c.k = e.username)
SELECT owner_department, Channel, count(*) AS complaints,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY owner_department) AS share_pct
FROM o GROUP BY owner_department, Channel
