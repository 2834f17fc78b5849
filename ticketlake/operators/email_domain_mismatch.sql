-- Username matches whose directory domain differs from the assignee's.
WITH e AS (SELECT EMP_ID, EMP_EMAIL_ADR, CASE WHEN EMP_EMAIL_ADR IS NULL THEN NULL WHEN strpos(EMP_EMAIL_ADR, '@') = 0 THEN '' ELSE substr(EMP_EMAIL_ADR, 1, strpos(EMP_EMAIL_ADR, '@') - 1) END AS username, substr(EMP_EMAIL_ADR, strpos(EMP_EMAIL_ADR, '@') + 1) AS dom FROM employees),
c AS (SELECT *, CASE WHEN AssignedUserName IS NULL THEN NULL WHEN strpos(AssignedUserName, '@') = 0 THEN '' ELSE substr(AssignedUserName, 1, strpos(AssignedUserName, '@') - 1) END AS k, substr(AssignedUserName, strpos(AssignedUserName, '@') + 1) AS cdom FROM complaints WHERE strpos(AssignedUserName, '@') > 0)
SELECT landing_file, line_no, TaskListItemID, AssignedUserName, EMP_ID, EMP_EMAIL_ADR
FROM c JOIN e ON c.k = e.username WHERE e.dom IS DISTINCT FROM c.cdom
