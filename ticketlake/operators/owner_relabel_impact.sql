-- Complaint rows whose owner departments differ between two directory snapshots.
WITH e AS (SELECT CASE WHEN EMP_EMAIL_ADR IS NULL THEN NULL WHEN strpos(EMP_EMAIL_ADR, '@') = 0 THEN '' ELSE substr(EMP_EMAIL_ADR, 1, strpos(EMP_EMAIL_ADR, '@') - 1) END AS username, coalesce(upper(EMP_CLASS_7), 'UNASSIGNED') AS dept, f.landed_at
           FROM employees JOIN landing_files f ON landing_file = f.file_name),
c AS (SELECT landing_file, line_no, CASE WHEN AssignedUserName IS NULL THEN NULL WHEN strpos(AssignedUserName, '@') = 0 THEN '' ELSE substr(AssignedUserName, 1, strpos(AssignedUserName, '@') - 1) END AS k FROM complaints),
d1 AS (SELECT c.landing_file, c.line_no, coalesce(string_agg(DISTINCT e.dept, '|' ORDER BY e.dept), 'UNASSIGNED') AS deps
       FROM c LEFT JOIN e ON c.k = e.username AND e.landed_at <= TIMESTAMP '2026-06-15 02:00:00' GROUP BY 1, 2),
d2 AS (SELECT c.landing_file, c.line_no, coalesce(string_agg(DISTINCT e.dept, '|' ORDER BY e.dept), 'UNASSIGNED') AS deps
       FROM c LEFT JOIN e ON c.k = e.username AND e.landed_at <= TIMESTAMP '2026-06-16 02:00:00' GROUP BY 1, 2)
SELECT d1.deps AS before, d2.deps AS after, count(*) AS rows
FROM d1 JOIN d2 ON d1.landing_file = d2.landing_file AND d1.line_no = d2.line_no
WHERE d1.deps <> d2.deps GROUP BY 1, 2
