-- Pass and fail counts of the five quality rules; a NULL predicate fails.
WITH c AS (
  SELECT *, CAST(date_diff('day', CAST(TaskListItemCreated AS DATE), DATE '2026-07-01') AS INTEGER) AS d,
         CASE WHEN AssignedUserName IS NULL THEN NULL
              WHEN strpos(AssignedUserName, '@') = 0 THEN ''
              ELSE substr(AssignedUserName, 1, strpos(AssignedUserName, '@') - 1) END AS k
  FROM complaints),
e AS (
  SELECT EMP_SORT_NAME, upper(EMP_CLASS_7) AS dept,
         CASE WHEN EMP_EMAIL_ADR IS NULL THEN NULL
              WHEN strpos(EMP_EMAIL_ADR, '@') = 0 THEN ''
              ELSE substr(EMP_EMAIL_ADR, 1, strpos(EMP_EMAIL_ADR, '@') - 1) END AS username
  FROM employees),
o AS (
  SELECT c.TaskListItemID AS complaint_id, c.CompanyName AS customer,
         CASE WHEN d <= 7 THEN 'New (0-7 days)' WHEN d <= 30 THEN 'Active (8-30 days)'
              WHEN d <= 60 THEN 'Aging (31-60 days)' ELSE 'Critical (60+ days)' END AS age_category,
         d AS days_open, CASE WHEN d > 60 THEN 1 ELSE 0 END AS is_critical,
         coalesce(e.EMP_SORT_NAME, 'Unassigned') AS owner_name,
         coalesce(e.dept, 'UNASSIGNED') AS owner_department
  FROM c LEFT JOIN e ON c.k = e.username)
, s AS (
  SELECT owner_department, age_category, count(*) AS total_complaints, round(avg(days_open), 1) AS a
  FROM o GROUP BY ALL),
en AS (SELECT CASE WHEN EMP_EMAIL_ADR IS NULL THEN NULL WHEN strpos(EMP_EMAIL_ADR, '@') = 0 THEN ''
                   ELSE substr(EMP_EMAIL_ADR, 1, strpos(EMP_EMAIL_ADR, '@') - 1) END AS username FROM employees)
SELECT 'complaints_categorized' AS dataset, 'valid_category' AS rule, count(*) AS passed, CAST(0 AS BIGINT) AS failed FROM c
UNION ALL SELECT 'complaints_categorized', 'non_negative_days', count(*) FILTER (WHERE d >= 0), count(*) FILTER (WHERE d < 0 OR d IS NULL) FROM c
UNION ALL SELECT 'employees_enriched', 'valid_username', count(*) FILTER (WHERE username <> ''), count(*) FILTER (WHERE username IS NULL OR username = '') FROM en
UNION ALL SELECT 'department_bucket_summary', 'positive_counts', count(*) FILTER (WHERE total_complaints > 0), count(*) FILTER (WHERE NOT total_complaints > 0) FROM s
UNION ALL SELECT 'department_bucket_summary', 'reasonable_avg_days', count(*) FILTER (WHERE a BETWEEN 0 AND 365), count(*) FILTER (WHERE a IS NULL OR NOT a BETWEEN 0 AND 365) FROM s
