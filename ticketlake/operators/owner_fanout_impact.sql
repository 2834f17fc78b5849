-- Complaint rows whose username matches several directory rows.
WITH e AS (SELECT CASE WHEN EMP_EMAIL_ADR IS NULL THEN NULL WHEN strpos(EMP_EMAIL_ADR, '@') = 0 THEN '' ELSE substr(EMP_EMAIL_ADR, 1, strpos(EMP_EMAIL_ADR, '@') - 1) END AS username, coalesce(upper(EMP_CLASS_7), 'UNASSIGNED') AS dept FROM employees),
c AS (SELECT landing_file, line_no, TaskListItemID, CASE WHEN AssignedUserName IS NULL THEN NULL WHEN strpos(AssignedUserName, '@') = 0 THEN '' ELSE substr(AssignedUserName, 1, strpos(AssignedUserName, '@') - 1) END AS local_part FROM complaints)
SELECT landing_file, line_no, TaskListItemID, local_part, count(*) AS matches, list_sort(list(DISTINCT dept)) AS departments
FROM c JOIN e ON c.local_part = e.username GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
