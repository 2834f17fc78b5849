-- Customer spellings that differ only by case or surrounding white space.
WITH n AS (SELECT CompanyName, lower(regexp_replace(CompanyName, '^\s+|\s+$', '', 'g')) AS nm FROM complaints)
SELECT nm AS normalized_name, count(DISTINCT CompanyName) AS variants, list_sort(list(DISTINCT CompanyName)) AS spellings, count(*) AS rows
FROM n WHERE nm IS NOT NULL AND nm <> '' GROUP BY nm HAVING count(DISTINCT CompanyName) >= 2
