-- Complaint files whose column set differs from the previous file's.
WITH f AS (SELECT file_name, landed_at, list_sort(list_distinct(string_split(header_line, ','))) AS s
           FROM landing_files WHERE folder = 'complaints'),
l AS (SELECT *, lag(s) OVER (ORDER BY landed_at, file_name) AS p FROM f)
SELECT file_name, landed_at, list_sort(list_filter(s, lambda x: NOT list_contains(p, x))) AS added_columns,
       list_sort(list_filter(p, lambda x: NOT list_contains(s, x))) AS removed_columns
FROM l WHERE p IS NOT NULL AND s <> p
