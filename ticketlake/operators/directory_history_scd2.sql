-- Version spans per employee, applying extracts in landing order.
WITH r AS (SELECT e.*, f.landed_at FROM employees e JOIN landing_files f ON e.landing_file = f.file_name WHERE EMP_ID IS NOT NULL),
x AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY EMP_ID, landed_at ORDER BY line_no DESC) AS rn FROM r) WHERE rn = 1),
s AS (SELECT *, lag((EMP_SORT_NAME, EMP_EMAIL_ADR, EMP_CLASS_7, EMP_MGR_ID)) OVER (PARTITION BY EMP_ID ORDER BY landed_at) AS pv FROM x),
st AS (SELECT * FROM s WHERE pv IS NULL OR pv IS DISTINCT FROM (EMP_SORT_NAME, EMP_EMAIL_ADR, EMP_CLASS_7, EMP_MGR_ID))
SELECT EMP_ID, EMP_SORT_NAME, EMP_EMAIL_ADR, EMP_CLASS_7, EMP_MGR_ID, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY EMP_ID ORDER BY landed_at) AS valid_to,
       lead(landed_at) OVER (PARTITION BY EMP_ID ORDER BY landed_at) IS NULL AS is_current
FROM st
