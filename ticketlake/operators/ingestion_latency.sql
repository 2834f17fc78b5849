-- Hours from creation to landing per landing date, with exact order statistics.
WITH l AS (SELECT CAST(f.landed_at AS DATE) AS landing_date,
                  (epoch_us(f.landed_at) - epoch_us(c.TaskListItemCreated)) / 3.6e9 AS h
           FROM complaints c JOIN landing_files f ON c.landing_file = f.file_name),
r AS (SELECT *, row_number() OVER (PARTITION BY landing_date ORDER BY h) AS pos, count(h) OVER (PARTITION BY landing_date) AS m
      FROM l WHERE h IS NOT NULL)
SELECT landing_date, count(*) AS rows, count(h) AS with_created, count(*) FILTER (WHERE h < 0) AS negative,
       (SELECT min(h) FROM r WHERE r.landing_date = l.landing_date AND r.pos = ceil(r.m / 2)) AS median_hours,
       (SELECT min(h) FROM r WHERE r.landing_date = l.landing_date AND r.pos = ceil(r.m * 95 / 100)) AS p95_hours,
       max(h) AS max_hours
FROM l GROUP BY landing_date
