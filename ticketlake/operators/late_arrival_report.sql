-- Creation dates that gained rows after their trend row was first published.
WITH fr AS (
  SELECT f.*, (SELECT min(run_ts) FROM refresh_runs r WHERE r.run_ts >= f.landed_at) AS first_ts FROM landing_files f),
vis AS (
  SELECT c.*, r.run_id, r.as_of, r.run_ts
  FROM complaints c JOIN fr f ON c.landing_file = f.file_name
  JOIN refresh_runs r ON f.landed_at <= r.run_ts
   AND (c.line_no <= f.lines_at_landing OR EXISTS (
        SELECT 1 FROM refresh_runs x WHERE x.run_ts <= r.run_ts AND x.run_ts >= f.last_modified_at
          AND (x.full_refresh OR x.run_ts = f.first_ts))))
, arr AS (SELECT landing_file, line_no, CAST(TaskListItemCreated AS DATE) AS d, min(run_id) AS a
             FROM vis WHERE TaskListItemCreated IS NOT NULL GROUP BY 1, 2, 3),
pub AS (SELECT d, min(a) AS p FROM arr GROUP BY d)
SELECT arr.d AS created_date, pub.p AS first_published_run_id, count(*) AS late_rows, max(a) AS last_revised_run_id,
       CAST(max(date_diff('day', arr.d, r.as_of)) AS INTEGER) AS max_delay_days
FROM arr JOIN pub ON arr.d = pub.d JOIN refresh_runs r ON r.run_id = arr.a
WHERE arr.a > pub.p GROUP BY 1, 2
