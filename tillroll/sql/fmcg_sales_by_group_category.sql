-- Monthly FMCG turnover and units per country and group level-4 category.
WITH cats AS (
  SELECT DISTINCT country, prd_sku_unique_code, id_nom_lv4_intl, ds_nom_lv4_intl
  FROM fmcg_product_scope
)
SELECT b.country, c.id_nom_lv4_intl, c.ds_nom_lv4_intl,
       CAST(date_trunc('month', b.transaction_date) AS DATE) AS month,
       sum(b.caht) AS caht, sum(b.uvc) AS uvc,
       CAST(count(DISTINCT b.prd_sku_unique_code) AS BIGINT) AS skus
FROM basket_lines b
JOIN cats c ON c.country = b.country AND c.prd_sku_unique_code = b.prd_sku_unique_code
GROUP BY ALL
