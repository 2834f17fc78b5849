-- Assignee values matching no username, with a near-match flag.
WITH u AS (SELECT DISTINCT CASE WHEN EMP_EMAIL_ADR IS NULL THEN NULL WHEN strpos(EMP_EMAIL_ADR, '@') = 0 THEN '' ELSE substr(EMP_EMAIL_ADR, 1, strpos(EMP_EMAIL_ADR, '@') - 1) END AS username FROM employees),
c AS (SELECT *, CASE WHEN AssignedUserName IS NULL THEN NULL WHEN strpos(AssignedUserName, '@') = 0 THEN '' ELSE substr(AssignedUserName, 1, strpos(AssignedUserName, '@') - 1) END AS k FROM complaints),
un AS (SELECT * FROM c WHERE k IS NULL OR k NOT IN (SELECT username FROM u WHERE username IS NOT NULL))
SELECT AssignedUserName AS assigned_user_name, count(*) AS complaints, count(DISTINCT CompanyName) AS distinct_customers,
       coalesce(lower(regexp_replace(any_value(k), '^\s+|\s+$', '', 'g')) IN
                (SELECT lower(regexp_replace(username, '^\s+|\s+$', '', 'g')) FROM u WHERE username IS NOT NULL), false) AS near_match
FROM un GROUP BY AssignedUserName
