-- Basket turnover, baskets and customers per segment while the membership was valid.
WITH matched AS (
  SELECT DISTINCT b.country, b.product_id, b.prd_item_unique_code, b.prd_sku_code,
         b.prd_sku_unique_code, b.client_id, b.store_id, b.transaction_id, b.transaction_date,
         b.transaction_temps, b.transaction_status, b.flag_promotion, b.caht,
         g.segmentation_desc, g.segment_desc
  FROM basket_lines b
  JOIN customer_segments g
    ON g.client_id = b.client_id AND g.country = b.country
   AND b.transaction_date >= g.cust_segmentation_validity_start_date
   AND (g.cust_segmentation_validity_end_date IS NULL
        OR b.transaction_date <= g.cust_segmentation_validity_end_date)
  WHERE b.client_id <> '-1'
)
SELECT country, segmentation_desc, segment_desc,
       CAST(count(DISTINCT client_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS baskets,
       sum(caht) AS caht
FROM matched
GROUP BY country, segmentation_desc, segment_desc
