-- Raw department spellings with standardized and trimmed forms.
SELECT EMP_CLASS_7 AS raw_department, upper(EMP_CLASS_7) AS standardized,
       upper(regexp_replace(EMP_CLASS_7, '^\s+|\s+$', '', 'g')) AS trimmed_standardized,
       count(DISTINCT EMP_ID) AS employees, count(*) AS rows
FROM employees GROUP BY 1
