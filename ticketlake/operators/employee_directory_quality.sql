-- Directory rows failing each of nine basic rules.
WITH e AS (SELECT *, CASE WHEN EMP_EMAIL_ADR IS NULL THEN NULL WHEN strpos(EMP_EMAIL_ADR, '@') = 0 THEN '' ELSE substr(EMP_EMAIL_ADR, 1, strpos(EMP_EMAIL_ADR, '@') - 1) END AS username,
                  EMP_MGR_ID IS NOT NULL AND EMP_MGR_ID NOT IN (SELECT EMP_ID FROM employees WHERE EMP_ID IS NOT NULL) AS dangling
           FROM employees),
p AS (SELECT
  count(*) AS n,
  count(*) FILTER (WHERE EMP_ID IS NULL) AS missing_emp_id,
  count(*) FILTER (WHERE EMP_SORT_NAME IS NULL) AS missing_name,
  count(*) FILTER (WHERE EMP_EMAIL_ADR IS NULL) AS missing_email,
  count(*) FILTER (WHERE EMP_EMAIL_ADR IS NOT NULL AND strpos(EMP_EMAIL_ADR, '@') = 0) AS email_without_at,
  count(*) FILTER (WHERE username = '') AS empty_username,
  count(*) FILTER (WHERE EMP_CLASS_7 IS NULL OR regexp_replace(EMP_CLASS_7, '^\s+|\s+$', '', 'g') = '') AS missing_department,
  count(*) FILTER (WHERE EMP_SORT_NAME <> regexp_replace(EMP_SORT_NAME, '^\s+|\s+$', '', 'g')
                      OR EMP_EMAIL_ADR <> regexp_replace(EMP_EMAIL_ADR, '^\s+|\s+$', '', 'g')
                      OR EMP_CLASS_7 <> regexp_replace(EMP_CLASS_7, '^\s+|\s+$', '', 'g')) AS padded_value,
  count(*) FILTER (WHERE dangling) AS dangling_manager,
  count(*) FILTER (WHERE EMP_MGR_ID = EMP_ID) AS self_manager
FROM e)
SELECT rule, failed, n AS rows FROM p UNPIVOT (failed FOR rule IN (missing_emp_id, missing_name, missing_email, email_without_at,
  empty_username, missing_department, padded_value, dangling_manager, self_manager))
