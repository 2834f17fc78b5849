-- Employees on a management loop with loop length and smallest id.
WITH RECURSIVE n AS (SELECT EMP_ID AS node, min(EMP_MGR_ID) AS m FROM employees WHERE EMP_ID IS NOT NULL GROUP BY 1),
g AS (SELECT n.node, n2.node AS parent FROM n LEFT JOIN n n2 ON n.m = n2.node),
w(start, cur, steps) AS (
  SELECT node, node, 0 FROM g
  UNION ALL
  SELECT w.start, g.parent, w.steps + 1 FROM w JOIN g ON w.cur = g.node
  WHERE g.parent IS NOT NULL AND w.steps < (SELECT count(*) FROM g))
, lp AS (SELECT start, min(steps) AS len FROM w WHERE cur = start AND steps > 0 GROUP BY start)
SELECT lp.start AS EMP_ID, CAST(lp.len AS INTEGER) AS cycle_length,
       (SELECT min(cur) FROM w WHERE w.start = lp.start) AS cycle_min_id
FROM lp
