-- Daily baskets and turnover per store with the lifecycle status that held on the day.
WITH daily AS (
  SELECT country, store_id, transaction_date, count(DISTINCT transaction_id) AS baskets, sum(caht) AS caht
  FROM basket_lines GROUP BY ALL
), held AS (
  SELECT DISTINCT ON (d.country, d.store_id, d.transaction_date)
         d.country, d.store_id, d.transaction_date, l.site_status_code
  FROM daily d
  JOIN d_site s ON s.ctry_code = d.country AND s.site_code = d.store_id AND s.site_del_flg IS NOT TRUE
  JOIN d_site_lifecycle l ON l.site_unique_code = s.site_unique_code AND l.is_deleted IS NOT TRUE
   AND CAST(l.site_status_start_date AS DATE) <= d.transaction_date
   AND (l.site_status_end_date IS NULL OR CAST(l.site_status_end_date AS DATE) > d.transaction_date)
  ORDER BY d.country, d.store_id, d.transaction_date, CAST(l.site_status_start_date AS DATE) DESC, l.site_status_code
)
SELECT d.country, d.store_id, d.transaction_date, h.site_status_code, CAST(d.baskets AS BIGINT) AS baskets, d.caht
FROM daily d
LEFT JOIN held h ON h.country = d.country AND h.store_id = d.store_id AND h.transaction_date = d.transaction_date
