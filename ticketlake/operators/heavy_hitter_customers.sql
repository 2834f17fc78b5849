-- Customers holding at least one percent of all rows (exact counts).
SELECT CompanyName AS customer, count(*) AS estimated_rows FROM complaints
WHERE CompanyName IS NOT NULL GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM complaints)
