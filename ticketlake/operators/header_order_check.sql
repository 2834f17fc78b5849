-- Complaint files whose leading header names are not the expected order.
WITH f AS (SELECT file_name, header_line, string_split(header_line, ',') AS names FROM landing_files WHERE folder = 'complaints'),
x AS (SELECT ['TaskListItemID', 'CompanyName', 'TaskListItemCreated', 'LastUpdateDateTime', 'AssignedUserName'] AS exp)
SELECT file_name, header_line,
       list_filter(exp, lambda n: NOT list_contains(names, n)) AS missing_columns,
       list_filter(names, lambda n: NOT list_contains(exp, n)) AS extra_columns
FROM f, x WHERE names[1:5] <> exp
