-- Department-by-bucket summary as each run saw it (rows visible at each run).
WITH fr AS (
  SELECT f.*, (SELECT min(run_ts) FROM refresh_runs r WHERE r.run_ts >= f.landed_at) AS first_ts FROM landing_files f),
vis AS (
  SELECT c.*, r.run_id, r.as_of, r.run_ts
  FROM complaints c JOIN fr f ON c.landing_file = f.file_name
  JOIN refresh_runs r ON f.landed_at <= r.run_ts
   AND (c.line_no <= f.lines_at_landing OR EXISTS (
        SELECT 1 FROM refresh_runs x WHERE x.run_ts <= r.run_ts AND x.run_ts >= f.last_modified_at
          AND (x.full_refresh OR x.run_ts = f.first_ts))))
, ev AS (
  SELECT e.*, r.run_id, CASE WHEN EMP_EMAIL_ADR IS NULL THEN NULL WHEN strpos(EMP_EMAIL_ADR, '@') = 0 THEN '' ELSE substr(EMP_EMAIL_ADR, 1, strpos(EMP_EMAIL_ADR, '@') - 1) END AS username, upper(EMP_CLASS_7) AS dept
  FROM employees e JOIN landing_files f ON e.landing_file = f.file_name JOIN refresh_runs r ON f.landed_at <= r.run_ts),
cv AS (SELECT *, CASE WHEN AssignedUserName IS NULL THEN NULL WHEN strpos(AssignedUserName, '@') = 0 THEN '' ELSE substr(AssignedUserName, 1, strpos(AssignedUserName, '@') - 1) END AS k, CAST(date_diff('day', CAST(TaskListItemCreated AS DATE), as_of) AS INTEGER) AS d FROM vis),
o AS (
  SELECT cv.run_id, cv.as_of, cv.CompanyName AS customer, cv.d,
         CASE WHEN d <= 7 THEN 'New (0-7 days)' WHEN d <= 30 THEN 'Active (8-30 days)'
              WHEN d <= 60 THEN 'Aging (31-60 days)' ELSE 'Critical (60+ days)' END AS age_category,
         coalesce(ev.dept, 'UNASSIGNED') AS owner_department
  FROM cv LEFT JOIN ev ON cv.run_id = ev.run_id AND cv.k = ev.username)
SELECT run_id, owner_department, age_category, as_of, count(*) AS total_complaints,
       count(DISTINCT customer) AS unique_customers, count(*) FILTER (WHERE d > 60) AS critical_count,
       round(avg(d), 1) + 0.0 AS avg_days_open
FROM o GROUP BY run_id, owner_department, age_category, as_of
