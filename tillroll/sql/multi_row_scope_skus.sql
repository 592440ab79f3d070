-- SKUs on two or more scope rows.
SELECT country, prd_sku_unique_code, CAST(count(*) AS BIGINT) AS scope_rows
FROM fmcg_product_scope
GROUP BY country, prd_sku_unique_code
HAVING count(*) >= 2
