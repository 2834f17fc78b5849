-- Per run after the first: earlier dates whose opened counts changed.
WITH fr AS (
  SELECT f.*, (SELECT min(run_ts) FROM refresh_runs r WHERE r.run_ts >= f.landed_at) AS first_ts FROM landing_files f),
vis AS (
  SELECT c.*, r.run_id, r.as_of, r.run_ts
  FROM complaints c JOIN fr f ON c.landing_file = f.file_name
  JOIN refresh_runs r ON f.landed_at <= r.run_ts
   AND (c.line_no <= f.lines_at_landing OR EXISTS (
        SELECT 1 FROM refresh_runs x WHERE x.run_ts <= r.run_ts AND x.run_ts >= f.last_modified_at
          AND (x.full_refresh OR x.run_ts = f.first_ts))))
, cnt AS (SELECT run_id, CAST(TaskListItemCreated AS DATE) AS d, count(*) AS n FROM vis WHERE TaskListItemCreated IS NOT NULL GROUP BY 1, 2),
pr AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev, lag(as_of) OVER (ORDER BY run_id) AS prev_as_of FROM refresh_runs),
ch AS (SELECT pr.run_id, c.d, c.n - coalesce(p.n, 0) AS delta
       FROM pr JOIN cnt c ON c.run_id = pr.run_id LEFT JOIN cnt p ON p.run_id = pr.prev AND p.d = c.d
       WHERE pr.prev IS NOT NULL AND c.d < pr.prev_as_of AND c.n <> coalesce(p.n, 0))
SELECT pr.run_id, count(ch.d) AS revised_dates, CAST(coalesce(sum(ch.delta), 0) AS BIGINT) AS rows_added_to_old_dates, min(ch.d) AS oldest_revised_date
FROM pr LEFT JOIN ch ON ch.run_id = pr.run_id WHERE pr.prev IS NOT NULL GROUP BY pr.run_id
