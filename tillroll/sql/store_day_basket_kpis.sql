-- Daily baskets, turnover, units, promotion turnover and identified customers per store.
SELECT country, store_id, transaction_date,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS baskets,
       sum(caht) AS caht, sum(cattc) AS cattc, sum(uvc) AS uvc,
       coalesce(sum(CASE WHEN flag_promotion = 1 THEN caht END), 0) AS promo_caht,
       CAST(count(DISTINCT CASE WHEN client_id <> '-1' THEN client_id END) AS BIGINT) AS customers
FROM basket_lines
GROUP BY country, store_id, transaction_date
