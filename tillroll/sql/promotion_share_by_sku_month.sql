-- Monthly share of turnover sold on promotion per country and SKU code.
SELECT country, prd_sku_code, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       sum(caht) AS caht,
       coalesce(sum(CASE WHEN flag_promotion = 1 THEN caht END), 0) AS promo_caht,
       coalesce(sum(CASE WHEN flag_promotion = 1 THEN caht END), 0) / nullif(sum(caht), 0) AS promo_share
FROM basket_lines
GROUP BY ALL
