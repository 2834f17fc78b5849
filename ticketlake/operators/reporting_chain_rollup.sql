-- Complaints owned below each employee in the management hierarchy.
WITH RECURSIVE n AS (SELECT EMP_ID AS node, min(EMP_MGR_ID) AS m FROM employees WHERE EMP_ID IS NOT NULL GROUP BY 1),
g AS (SELECT n.node, n2.node AS parent FROM n LEFT JOIN n n2 ON n.m = n2.node),
w(start, cur, steps) AS (
  SELECT node, node, 0 FROM g
  UNION ALL
  SELECT w.start, g.parent, w.steps + 1 FROM w JOIN g ON w.cur = g.node
  WHERE g.parent IS NOT NULL AND w.steps < (SELECT count(*) FROM g))
, anc AS (SELECT DISTINCT start AS node, cur AS anc FROM w WHERE steps >= 1
             UNION SELECT node, node FROM g),
u AS (SELECT DISTINCT EMP_ID, CASE WHEN EMP_EMAIL_ADR IS NULL THEN NULL WHEN strpos(EMP_EMAIL_ADR, '@') = 0 THEN '' ELSE substr(EMP_EMAIL_ADR, 1, strpos(EMP_EMAIL_ADR, '@') - 1) END AS username FROM employees WHERE EMP_ID IS NOT NULL),
k AS (SELECT CASE WHEN AssignedUserName IS NULL THEN NULL WHEN strpos(AssignedUserName, '@') = 0 THEN '' ELSE substr(AssignedUserName, 1, strpos(AssignedUserName, '@') - 1) END AS k, count(*) AS n FROM complaints GROUP BY 1),
d AS (SELECT u.EMP_ID, sum(k.n) AS direct FROM u JOIN k ON u.username = k.k GROUP BY 1)
SELECT g.node AS EMP_ID, CAST(coalesce(d.direct, 0) AS BIGINT) AS direct_complaints,
       (SELECT count(*) FROM anc WHERE anc.anc = g.node) AS subtree_size,
       (SELECT CAST(coalesce(sum(d2.direct), 0) AS BIGINT) FROM anc LEFT JOIN d d2 ON d2.EMP_ID = anc.node WHERE anc.anc = g.node) AS subtree_complaints
FROM g LEFT JOIN d ON d.EMP_ID = g.node
