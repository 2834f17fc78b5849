-- Usernames held by two or more employee ids.
WITH e AS (SELECT EMP_ID, CASE WHEN EMP_EMAIL_ADR IS NULL THEN NULL WHEN strpos(EMP_EMAIL_ADR, '@') = 0 THEN '' ELSE substr(EMP_EMAIL_ADR, 1, strpos(EMP_EMAIL_ADR, '@') - 1) END AS username FROM employees),
h AS (SELECT username, count(DISTINCT EMP_ID) + max(CASE WHEN EMP_ID IS NULL THEN 1 ELSE 0 END) AS employees,
             list_sort(list(DISTINCT EMP_ID) FILTER (WHERE EMP_ID IS NOT NULL)) AS emp_ids
      FROM e WHERE username IS NOT NULL GROUP BY 1)
SELECT username, CAST(employees AS BIGINT) AS employees, emp_ids,
       (SELECT count(*) FROM complaints WHERE CASE WHEN AssignedUserName IS NULL THEN NULL WHEN strpos(AssignedUserName, '@') = 0 THEN '' ELSE substr(AssignedUserName, 1, strpos(AssignedUserName, '@') - 1) END = h.username) AS complaints
FROM h WHERE employees >= 2
