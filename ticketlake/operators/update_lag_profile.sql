-- Days from opening to last update per age bucket, exact order statistics.
WITH l AS (SELECT CASE WHEN CAST(date_diff('day', CAST(TaskListItemCreated AS DATE), DATE '2026-07-01') AS INTEGER) <= 7 THEN 'New (0-7 days)' WHEN CAST(date_diff('day', CAST(TaskListItemCreated AS DATE), DATE '2026-07-01') AS INTEGER) <= 30 THEN 'Active (8-30 days)'
                       WHEN CAST(date_diff('day', CAST(TaskListItemCreated AS DATE), DATE '2026-07-01') AS INTEGER) <= 60 THEN 'Aging (31-60 days)' ELSE 'Critical (60+ days)' END AS age_category,
                  CAST(date_diff('day', CAST(TaskListItemCreated AS DATE), CAST(LastUpdateDateTime AS DATE)) AS INTEGER) AS lag
           FROM complaints),
r AS (SELECT *, row_number() OVER (PARTITION BY age_category ORDER BY lag) AS pos, count(lag) OVER (PARTITION BY age_category) AS m
      FROM l WHERE lag IS NOT NULL)
SELECT age_category, count(*) AS rows, count(lag) AS with_lag, count(*) FILTER (WHERE lag < 0) AS negative_lag,
       (SELECT min(lag) FROM r WHERE r.age_category = l.age_category AND r.pos = ceil(r.m / 2)) AS median_lag,
       (SELECT min(lag) FROM r WHERE r.age_category = l.age_category AND r.pos = ceil(r.m * 9 / 10)) AS p90_lag,
       max(lag) AS max_lag
FROM l GROUP BY age_category
