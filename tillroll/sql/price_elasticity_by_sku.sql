-- Slope of ln(weekly units) on ln(price) per SKU.
WITH weekly AS (
  SELECT country, prd_sku_unique_code, date_trunc('week', transaction_date) AS week, sum(uvc) AS units, sum(cattc) / sum(uvc) AS price
  FROM basket_lines_distinct_scope GROUP BY ALL HAVING sum(uvc) > 0 AND sum(cattc) > 0
), centred AS (
  SELECT country, prd_sku_unique_code, price, ln(price) - avg(ln(price)) OVER sku AS x, ln(units) - avg(ln(units)) OVER sku AS y
  FROM weekly WINDOW sku AS (PARTITION BY country, prd_sku_unique_code)
)
SELECT country, prd_sku_unique_code, count(*) AS weeks,
       CASE WHEN max(price) >= 1.001 * min(price) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred GROUP BY ALL
