-- Employee ids listed more than once and whether the copies agree.
SELECT EMP_ID, count(*) AS rows, count(DISTINCT (EMP_SORT_NAME, EMP_EMAIL_ADR, EMP_CLASS_7, EMP_MGR_ID)) AS distinct_versions,
       count(DISTINCT landing_file) AS files,
       coalesce(list_sort(list(DISTINCT EMP_CLASS_7) FILTER (WHERE EMP_CLASS_7 IS NOT NULL)), []) AS departments
FROM employees WHERE EMP_ID IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
