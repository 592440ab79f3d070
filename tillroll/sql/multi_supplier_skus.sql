-- SKU and barcode pairs bought from two or more departments.
SELECT s.sid_sku, s.sid_ean, CAST(count(DISTINCT s.sid_activity_department) AS BIGINT) AS departments
FROM monthly_sales s
JOIN suppliers d ON d.sid_activity_department = s.sid_activity_department
GROUP BY s.sid_sku, s.sid_ean
HAVING count(DISTINCT s.sid_activity_department) >= 2
