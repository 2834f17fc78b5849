-- Rows that changed age bucket since the previous run, or are new to it.
WITH fr AS (
  SELECT f.*, (SELECT min(run_ts) FROM refresh_runs r WHERE r.run_ts >= f.landed_at) AS first_ts FROM landing_files f),
vis AS (
  SELECT c.*, r.run_id, r.as_of, r.run_ts
  FROM complaints c JOIN fr f ON c.landing_file = f.file_name
  JOIN refresh_runs r ON f.landed_at <= r.run_ts
   AND (c.line_no <= f.lines_at_landing OR EXISTS (
        SELECT 1 FROM refresh_runs x WHERE x.run_ts <= r.run_ts AND x.run_ts >= f.last_modified_at
          AND (x.full_refresh OR x.run_ts = f.first_ts))))
, b AS (
  SELECT run_id, landing_file, line_no,
         CASE WHEN date_diff('day', CAST(TaskListItemCreated AS DATE), as_of) <= 7 THEN 'New (0-7 days)'
              WHEN date_diff('day', CAST(TaskListItemCreated AS DATE), as_of) <= 30 THEN 'Active (8-30 days)'
              WHEN date_diff('day', CAST(TaskListItemCreated AS DATE), as_of) <= 60 THEN 'Aging (31-60 days)'
              ELSE 'Critical (60+ days)' END AS cat FROM vis),
pr AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev FROM refresh_runs)
SELECT cur.run_id, coalesce(p.cat, 'NOT_PRESENT') AS from_category, cur.cat AS to_category, count(*) AS rows
FROM b cur JOIN pr ON pr.run_id = cur.run_id AND pr.prev IS NOT NULL
LEFT JOIN b p ON p.run_id = pr.prev AND p.landing_file = cur.landing_file AND p.line_no = cur.line_no
WHERE coalesce(p.cat, 'NOT_PRESENT') <> cur.cat
GROUP BY 1, 2, 3
