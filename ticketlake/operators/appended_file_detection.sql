-- Complaint files changed after their first read, with missed lines and the recovering full refresh.
WITH f AS (SELECT * FROM landing_files WHERE folder = 'complaints'),
fr AS (SELECT f.*, (SELECT run_id FROM refresh_runs r WHERE r.run_ts >= f.landed_at ORDER BY run_ts LIMIT 1) AS first_run_id,
              (SELECT run_ts FROM refresh_runs r WHERE r.run_ts >= f.landed_at ORDER BY run_ts LIMIT 1) AS first_run_ts,
              (SELECT run_id FROM refresh_runs r WHERE r.full_refresh AND r.run_ts >= f.last_modified_at ORDER BY run_ts LIMIT 1) AS rec
       FROM f),
lines AS (SELECT landing_file, line_no FROM complaints UNION ALL SELECT landing_file, line_no FROM complaint_bad_lines)
SELECT file_name, first_run_id AS first_read_run_id, last_modified_at,
       (SELECT count(*) FROM lines WHERE lines.landing_file = fr.file_name AND lines.line_no > fr.lines_at_landing) AS missed_lines,
       rec AS recovered_by_run_id
FROM fr WHERE first_run_id IS NULL OR last_modified_at > first_run_ts
