-- Tickets opened within seven days of the same customer's previous ticket.
WITH t AS (SELECT CompanyName AS customer, TaskListItemID AS id, min(TaskListItemCreated) AS ts
           FROM complaints WHERE CompanyName IS NOT NULL AND TaskListItemID IS NOT NULL AND TaskListItemCreated IS NOT NULL
           GROUP BY 1, 2),
f AS (SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY customer ORDER BY ts, id)) <= 7 * 86400000000, false) AS rep,
             row_number() OVER (PARTITION BY customer ORDER BY ts, id) AS rn FROM t),
g AS (SELECT *, sum(CASE WHEN rep THEN 0 ELSE 1 END) OVER (PARTITION BY customer ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS grp FROM f),
s AS (SELECT customer, grp, count(*) FILTER (WHERE rep) AS r, count(*) AS n FROM g GROUP BY 1, 2)
SELECT customer, sum(n)::BIGINT AS tickets, sum(r)::BIGINT AS repeats, sum(r) / (sum(n) - 1) AS repeat_rate, CAST(max(r) AS INTEGER) AS max_streak
FROM s GROUP BY customer HAVING sum(n) >= 2
