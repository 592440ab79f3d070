-- Units per basket on and off promotion per country, SKU code and month, and the uplift.
WITH per_flag AS (
  SELECT country, prd_sku_code, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         sum(CASE WHEN flag_promotion = 1 THEN uvc END) AS units_1,
         count(DISTINCT CASE WHEN flag_promotion = 1 THEN transaction_id END) AS baskets_1,
         sum(CASE WHEN flag_promotion = 0 THEN uvc END) AS units_0,
         count(DISTINCT CASE WHEN flag_promotion = 0 THEN transaction_id END) AS baskets_0
  FROM basket_lines
  GROUP BY country, prd_sku_code, month
), rates AS (
  SELECT *,
         CASE WHEN baskets_1 = 0 THEN NULL ELSE units_1 / baskets_1 END AS promo,
         CASE WHEN baskets_0 = 0 THEN NULL ELSE units_0 / baskets_0 END AS regular
  FROM per_flag
)
SELECT country, prd_sku_code, month, baskets_1 AS promo_baskets, promo AS promo_units_per_basket,
       baskets_0 AS regular_baskets, regular AS regular_units_per_basket,
       CASE WHEN regular = 0 THEN NULL ELSE promo / regular END - 1.0 AS uplift
FROM rates
