-- Depth, top manager and direct reports per employee (walks up each chain).
WITH RECURSIVE n AS (SELECT EMP_ID AS node, min(EMP_MGR_ID) AS m FROM employees WHERE EMP_ID IS NOT NULL GROUP BY 1),
g AS (SELECT n.node, n2.node AS parent FROM n LEFT JOIN n n2 ON n.m = n2.node),
w(start, cur, steps) AS (
  SELECT node, node, 0 FROM g
  UNION ALL
  SELECT w.start, g.parent, w.steps + 1 FROM w JOIN g ON w.cur = g.node
  WHERE g.parent IS NOT NULL AND w.steps < (SELECT count(*) FROM g))
, ends AS (SELECT w.start, w.steps, w.cur FROM w JOIN g ON w.cur = g.node WHERE g.parent IS NULL)
SELECT g.node AS EMP_ID, CAST(ends.steps AS INTEGER) AS depth, ends.cur AS root_id,
       (SELECT count(*) FROM g g2 WHERE g2.parent = g.node) AS direct_reports
FROM g LEFT JOIN ends ON ends.start = g.node
