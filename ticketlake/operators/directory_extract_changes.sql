-- Employees whose record in later extracts differs from the first extract.
WITH r AS (SELECT e.*, f.landed_at, f.landed_at = (SELECT min(landed_at) FROM landing_files WHERE folder = 'employees') AS base
           FROM employees e JOIN landing_files f ON e.landing_file = f.file_name WHERE EMP_ID IS NOT NULL),
rep AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY EMP_ID, base ORDER BY landed_at DESC, line_no DESC) AS rn FROM r) WHERE rn = 1),
o AS (SELECT * FROM rep WHERE base), n AS (SELECT * FROM rep WHERE NOT base),
j AS (SELECT o.EMP_ID,
             list_filter([CASE WHEN o.EMP_SORT_NAME IS DISTINCT FROM n.EMP_SORT_NAME THEN 'EMP_SORT_NAME' END,
                          CASE WHEN o.EMP_EMAIL_ADR IS DISTINCT FROM n.EMP_EMAIL_ADR THEN 'EMP_EMAIL_ADR' END,
                          CASE WHEN o.EMP_CLASS_7 IS DISTINCT FROM n.EMP_CLASS_7 THEN 'EMP_CLASS_7' END,
                          CASE WHEN o.EMP_MGR_ID IS DISTINCT FROM n.EMP_MGR_ID THEN 'EMP_MGR_ID' END], lambda x: x IS NOT NULL) AS changed_columns,
             o.EMP_CLASS_7 AS old_department, n.EMP_CLASS_7 AS new_department
      FROM o JOIN n ON o.EMP_ID = n.EMP_ID)
SELECT * FROM j WHERE len(changed_columns) > 0
